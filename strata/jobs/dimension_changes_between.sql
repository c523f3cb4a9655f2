-- Keys whose dimension differs between 2024-02-01 and 2024-03-01 (UTC), with the
-- sorted changed columns; rows tied on version and time pick the greatest values.
WITH a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY c_customer_id ORDER BY created_by DESC, etl_datetime DESC, c_customer_sk DESC NULLS LAST, c_salutation DESC NULLS LAST, c_preferred_cust_flag DESC NULLS LAST, c_birth_day DESC NULLS LAST, c_birth_month DESC NULLS LAST, c_birth_year DESC NULLS LAST, c_birth_country DESC NULLS LAST, c_login DESC NULLS LAST, c_acctbal DESC NULLS LAST, c_last_review_date_sk DESC NULLS LAST, c_email_domain DESC NULLS LAST) AS rn
    FROM customer_history
    WHERE c_customer_id IS NOT NULL AND etl_datetime <= TIMESTAMPTZ '2024-02-01 00:00:00+00'
      AND (deactivated_date IS NULL OR TIMESTAMPTZ '2024-02-01 00:00:00+00' < deactivated_date)
  ) WHERE rn = 1
),
b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY c_customer_id ORDER BY created_by DESC, etl_datetime DESC, c_customer_sk DESC NULLS LAST, c_salutation DESC NULLS LAST, c_preferred_cust_flag DESC NULLS LAST, c_birth_day DESC NULLS LAST, c_birth_month DESC NULLS LAST, c_birth_year DESC NULLS LAST, c_birth_country DESC NULLS LAST, c_login DESC NULLS LAST, c_acctbal DESC NULLS LAST, c_last_review_date_sk DESC NULLS LAST, c_email_domain DESC NULLS LAST) AS rn
    FROM customer_history
    WHERE c_customer_id IS NOT NULL AND etl_datetime <= TIMESTAMPTZ '2024-03-01 00:00:00+00'
      AND (deactivated_date IS NULL OR TIMESTAMPTZ '2024-03-01 00:00:00+00' < deactivated_date)
  ) WHERE rn = 1
),
j AS (
  SELECT coalesce(a.c_customer_id, b.c_customer_id) AS c_customer_id,
         CASE WHEN a.c_customer_id IS NULL THEN 'added' WHEN b.c_customer_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
         list_filter([
           CASE WHEN a.c_acctbal IS DISTINCT FROM b.c_acctbal THEN 'c_acctbal' END,
           CASE WHEN a.c_birth_country IS DISTINCT FROM b.c_birth_country THEN 'c_birth_country' END,
           CASE WHEN a.c_birth_day IS DISTINCT FROM b.c_birth_day THEN 'c_birth_day' END,
           CASE WHEN a.c_birth_month IS DISTINCT FROM b.c_birth_month THEN 'c_birth_month' END,
           CASE WHEN a.c_birth_year IS DISTINCT FROM b.c_birth_year THEN 'c_birth_year' END,
           CASE WHEN a.c_customer_sk IS DISTINCT FROM b.c_customer_sk THEN 'c_customer_sk' END,
           CASE WHEN a.c_email_domain IS DISTINCT FROM b.c_email_domain THEN 'c_email_domain' END,
           CASE WHEN a.c_last_review_date_sk IS DISTINCT FROM b.c_last_review_date_sk THEN 'c_last_review_date_sk' END,
           CASE WHEN a.c_login IS DISTINCT FROM b.c_login THEN 'c_login' END,
           CASE WHEN a.c_preferred_cust_flag IS DISTINCT FROM b.c_preferred_cust_flag THEN 'c_preferred_cust_flag' END,
           CASE WHEN a.c_salutation IS DISTINCT FROM b.c_salutation THEN 'c_salutation' END
         ], lambda x: x IS NOT NULL) AS cols
  FROM a FULL OUTER JOIN b ON a.c_customer_id = b.c_customer_id
)
SELECT c_customer_id, change, CASE WHEN change = 'changed' THEN cols ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM j WHERE change <> 'changed' OR len(cols) > 0
