-- Contiguous validity intervals per stored version (rows tied on version and
-- time in a fixed order: the open one last, then by value).
SELECT c_customer_id, created_by, etl_datetime AS valid_from,
       lead(etl_datetime) OVER w AS valid_to,
       lead(1) OVER w IS NULL AS is_latest
FROM customer_history
WHERE c_customer_id IS NOT NULL
WINDOW w AS (PARTITION BY c_customer_id ORDER BY created_by, etl_datetime, deactivated_date ASC NULLS LAST, c_customer_sk ASC NULLS FIRST, c_salutation ASC NULLS FIRST, c_preferred_cust_flag ASC NULLS FIRST, c_birth_day ASC NULLS FIRST, c_birth_month ASC NULLS FIRST, c_birth_year ASC NULLS FIRST, c_birth_country ASC NULLS FIRST, c_login ASC NULLS FIRST, c_acctbal ASC NULLS FIRST, c_last_review_date_sk ASC NULLS FIRST, c_email_domain ASC NULLS FIRST, is_current ASC NULLS FIRST)
