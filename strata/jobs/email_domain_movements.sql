-- Joins every month's two ends to the rows valid then; customers are matched by key.
WITH bounds AS (
  SELECT date_trunc('month', min(etl_datetime)) AS lo, date_trunc('month', max(etl_datetime)) AS hi FROM customer_history
), months AS (
  SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS month FROM bounds
), moments AS (
  SELECT month AS moment FROM months UNION SELECT month + INTERVAL 1 MONTH FROM months
), states AS (
  SELECT moment, c_customer_id, c_email_domain
  FROM moments JOIN customer_history
    ON etl_datetime <= moment AND (deactivated_date IS NULL OR moment < deactivated_date) AND c_customer_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY moment, c_customer_id ORDER BY created_by DESC, etl_datetime DESC, c_email_domain DESC NULLS LAST
  ) = 1
), opened AS (
  SELECT m.month, s.c_customer_id, s.c_email_domain FROM months m JOIN states s ON s.moment = m.month
), closed AS (
  SELECT m.month, s.c_customer_id, s.c_email_domain FROM months m JOIN states s ON s.moment = m.month + INTERVAL 1 MONTH
), ends AS (
  SELECT o.month, o.c_email_domain, 1 AS opening, 0 AS joined, 0 AS moved_in,
         (c.c_customer_id IS NOT NULL AND c.c_email_domain IS DISTINCT FROM o.c_email_domain)::INT AS moved_out,
         (c.c_customer_id IS NULL)::INT AS lost, 0 AS closing
  FROM opened o LEFT JOIN closed c ON c.month = o.month AND c.c_customer_id = o.c_customer_id
  UNION ALL
  SELECT c.month, c.c_email_domain, 0, (o.c_customer_id IS NULL)::INT,
         (o.c_customer_id IS NOT NULL AND c.c_email_domain IS DISTINCT FROM o.c_email_domain)::INT, 0, 0, 1
  FROM closed c LEFT JOIN opened o ON o.month = c.month AND o.c_customer_id = c.c_customer_id
)
SELECT month::DATE AS month, c_email_domain, sum(opening)::BIGINT AS opening, sum(joined)::BIGINT AS joined,
       sum(moved_in)::BIGINT AS moved_in, sum(moved_out)::BIGINT AS moved_out, sum(lost)::BIGINT AS lost, sum(closing)::BIGINT AS closing
FROM ends
GROUP BY ALL
