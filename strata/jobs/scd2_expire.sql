-- Close every open version but the newest of its key, at 2024-04-01 00:00:00 UTC.
SELECT c_customer_id, c_customer_sk, c_salutation, c_preferred_cust_flag, c_birth_day, c_birth_month,
       c_birth_year, c_birth_country, c_login, c_acctbal, c_last_review_date_sk, c_email_domain,
       CASE WHEN rn > 1 THEN 'N' ELSE is_current END AS is_current, etl_datetime, created_by,
       CASE WHEN rn > 1 THEN TIMESTAMPTZ '2024-04-01 00:00:00+00' ELSE deactivated_date END AS deactivated_date
FROM (
  SELECT *, CASE WHEN is_current = 'Y' AND c_customer_id IS NOT NULL
                 THEN row_number() OVER (PARTITION BY c_customer_id, is_current = 'Y' ORDER BY created_by DESC, etl_datetime DESC)
            END AS rn
  FROM customer_history
)
