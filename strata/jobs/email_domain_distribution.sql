-- Current customers per email domain and their share of all current keys.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY c_customer_id ORDER BY created_by DESC, etl_datetime DESC,
                                                  c_customer_sk DESC NULLS LAST, c_salutation DESC NULLS LAST, c_preferred_cust_flag DESC NULLS LAST, c_birth_day DESC NULLS LAST, c_birth_month DESC NULLS LAST, c_birth_year DESC NULLS LAST, c_birth_country DESC NULLS LAST, c_login DESC NULLS LAST, c_acctbal DESC NULLS LAST, c_last_review_date_sk DESC NULLS LAST, c_email_domain DESC NULLS LAST) AS rn
    FROM customer_history WHERE is_current = 'Y' AND c_customer_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT c_email_domain, count(*) AS customers, count(*) / (SELECT count(*) FROM cur) AS share
FROM cur GROUP BY c_email_domain
