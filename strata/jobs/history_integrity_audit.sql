-- Damage in the history table, one row per (issue, key) with the rows involved.
WITH k AS (
  SELECT *,
         lead(etl_datetime) OVER w AS next_start,
         row_number() OVER w AS pos
  FROM customer_history
  WHERE c_customer_id IS NOT NULL
  WINDOW w AS (PARTITION BY c_customer_id ORDER BY created_by, etl_datetime, deactivated_date ASC NULLS LAST,
               c_customer_sk ASC NULLS FIRST, c_salutation ASC NULLS FIRST, c_preferred_cust_flag ASC NULLS FIRST,
               c_birth_day ASC NULLS FIRST, c_birth_month ASC NULLS FIRST, c_birth_year ASC NULLS FIRST,
               c_birth_country ASC NULLS FIRST, c_login ASC NULLS FIRST, c_acctbal ASC NULLS FIRST,
               c_last_review_date_sk ASC NULLS FIRST, c_email_domain ASC NULLS FIRST, is_current ASC NULLS FIRST)
),
o AS (
  SELECT *, coalesce(deactivated_date > next_start, false) AS ov FROM k
),
o2 AS (
  SELECT *, coalesce(lag(ov) OVER (PARTITION BY c_customer_id ORDER BY pos), false) AS ov_prev FROM o
),
agg AS (
  SELECT c_customer_id,
         count(*) AS n,
         count(*) FILTER (WHERE is_current = 'Y') AS open,
         count(*) FILTER (WHERE is_current = 'Y' AND deactivated_date IS NOT NULL) AS open_deact,
         count(*) FILTER (WHERE is_current = 'N' AND deactivated_date IS NULL) AS closed_nodate,
         count(*) FILTER (WHERE is_current IS NULL OR is_current NOT IN ('Y', 'N')) AS bad,
         count(*) FILTER (WHERE ov OR ov_prev) AS overlap
  FROM o2 GROUP BY c_customer_id
)
SELECT 'no_open_row' AS issue, c_customer_id, n AS rows FROM agg WHERE open = 0
UNION ALL SELECT 'several_open_rows', c_customer_id, open FROM agg WHERE open > 1
UNION ALL SELECT 'open_but_deactivated', c_customer_id, open_deact FROM agg WHERE open_deact > 0
UNION ALL SELECT 'closed_without_date', c_customer_id, closed_nodate FROM agg WHERE closed_nodate > 0
UNION ALL SELECT 'bad_flag', c_customer_id, bad FROM agg WHERE bad > 0
UNION ALL SELECT 'overlap', c_customer_id, overlap FROM agg WHERE overlap > 0
UNION ALL SELECT 'null_key', NULL, count(*) FROM customer_history WHERE c_customer_id IS NULL HAVING count(*) > 0
