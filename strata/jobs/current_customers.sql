-- Current version of every customer: open rows of non-null keys, newest per key
-- (rows tied on version and time: the greatest remaining values, nulls smallest).
SELECT c_customer_id, c_customer_sk, c_salutation, c_preferred_cust_flag, c_birth_day, c_birth_month,
       c_birth_year, c_birth_country, c_login, c_acctbal, c_last_review_date_sk, c_email_domain,
       etl_datetime, created_by
FROM (
  SELECT *, row_number() OVER (PARTITION BY c_customer_id ORDER BY created_by DESC, etl_datetime DESC,
                                                  c_customer_sk DESC NULLS LAST, c_salutation DESC NULLS LAST, c_preferred_cust_flag DESC NULLS LAST, c_birth_day DESC NULLS LAST, c_birth_month DESC NULLS LAST, c_birth_year DESC NULLS LAST, c_birth_country DESC NULLS LAST, c_login DESC NULLS LAST, c_acctbal DESC NULLS LAST, c_last_review_date_sk DESC NULLS LAST, c_email_domain DESC NULLS LAST) AS rn
  FROM customer_history
  WHERE is_current = 'Y' AND c_customer_id IS NOT NULL
) WHERE rn = 1
