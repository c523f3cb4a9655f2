-- A consistent Type 2 table: repeated rows once; per key the last version open,
-- every other closed at the next version's start; null-key rows as they are.
WITH d AS (SELECT DISTINCT * FROM customer_history)
SELECT c_customer_id, c_customer_sk, c_salutation, c_preferred_cust_flag, c_birth_day, c_birth_month,
       c_birth_year, c_birth_country, c_login, c_acctbal, c_last_review_date_sk, c_email_domain,
       CASE WHEN lead(1) OVER w IS NULL THEN 'Y' ELSE 'N' END AS is_current, etl_datetime, created_by,
       CASE WHEN lead(1) OVER w IS NULL THEN NULL ELSE lead(etl_datetime) OVER w END AS deactivated_date
FROM d WHERE c_customer_id IS NOT NULL
WINDOW w AS (PARTITION BY c_customer_id ORDER BY created_by, etl_datetime, deactivated_date ASC NULLS LAST, c_customer_sk ASC NULLS FIRST, c_salutation ASC NULLS FIRST, c_preferred_cust_flag ASC NULLS FIRST, c_birth_day ASC NULLS FIRST, c_birth_month ASC NULLS FIRST, c_birth_year ASC NULLS FIRST, c_birth_country ASC NULLS FIRST, c_login ASC NULLS FIRST, c_acctbal ASC NULLS FIRST, c_last_review_date_sk ASC NULLS FIRST, c_email_domain ASC NULLS FIRST, is_current ASC NULLS FIRST)
UNION ALL
SELECT * FROM d WHERE c_customer_id IS NULL
