-- Per column: versions differing from the key's previous version (null and value differ).
WITH d AS (
  SELECT
    lag(1) OVER w IS NOT NULL AS has_prev,
    c_customer_sk IS DISTINCT FROM lag(c_customer_sk) OVER w AS c_customer_sk,
    c_salutation IS DISTINCT FROM lag(c_salutation) OVER w AS c_salutation,
    c_preferred_cust_flag IS DISTINCT FROM lag(c_preferred_cust_flag) OVER w AS c_preferred_cust_flag,
    c_birth_day IS DISTINCT FROM lag(c_birth_day) OVER w AS c_birth_day,
    c_birth_month IS DISTINCT FROM lag(c_birth_month) OVER w AS c_birth_month,
    c_birth_year IS DISTINCT FROM lag(c_birth_year) OVER w AS c_birth_year,
    c_birth_country IS DISTINCT FROM lag(c_birth_country) OVER w AS c_birth_country,
    c_login IS DISTINCT FROM lag(c_login) OVER w AS c_login,
    c_acctbal IS DISTINCT FROM lag(c_acctbal) OVER w AS c_acctbal,
    c_last_review_date_sk IS DISTINCT FROM lag(c_last_review_date_sk) OVER w AS c_last_review_date_sk,
    c_email_domain IS DISTINCT FROM lag(c_email_domain) OVER w AS c_email_domain
  FROM customer_history
  WHERE c_customer_id IS NOT NULL
  WINDOW w AS (PARTITION BY c_customer_id ORDER BY created_by, etl_datetime, deactivated_date ASC NULLS LAST, c_customer_sk ASC NULLS FIRST, c_salutation ASC NULLS FIRST, c_preferred_cust_flag ASC NULLS FIRST, c_birth_day ASC NULLS FIRST, c_birth_month ASC NULLS FIRST, c_birth_year ASC NULLS FIRST, c_birth_country ASC NULLS FIRST, c_login ASC NULLS FIRST, c_acctbal ASC NULLS FIRST, c_last_review_date_sk ASC NULLS FIRST, c_email_domain ASC NULLS FIRST, is_current ASC NULLS FIRST)
)
SELECT column_name, CAST(changes AS BIGINT) AS changes FROM (
  SELECT
    count(*) FILTER (WHERE has_prev AND c_customer_sk) AS c_customer_sk,
    count(*) FILTER (WHERE has_prev AND c_salutation) AS c_salutation,
    count(*) FILTER (WHERE has_prev AND c_preferred_cust_flag) AS c_preferred_cust_flag,
    count(*) FILTER (WHERE has_prev AND c_birth_day) AS c_birth_day,
    count(*) FILTER (WHERE has_prev AND c_birth_month) AS c_birth_month,
    count(*) FILTER (WHERE has_prev AND c_birth_year) AS c_birth_year,
    count(*) FILTER (WHERE has_prev AND c_birth_country) AS c_birth_country,
    count(*) FILTER (WHERE has_prev AND c_login) AS c_login,
    count(*) FILTER (WHERE has_prev AND c_acctbal) AS c_acctbal,
    count(*) FILTER (WHERE has_prev AND c_last_review_date_sk) AS c_last_review_date_sk,
    count(*) FILTER (WHERE has_prev AND c_email_domain) AS c_email_domain
  FROM d
) UNPIVOT (changes FOR column_name IN (c_customer_sk, c_salutation, c_preferred_cust_flag, c_birth_day,
           c_birth_month, c_birth_year, c_birth_country, c_login, c_acctbal, c_last_review_date_sk, c_email_domain))
