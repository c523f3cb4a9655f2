-- Current customers not delivered in the 30 days before 2024-04-01 00:00:00 UTC.
WITH cur AS (
  SELECT DISTINCT c_customer_id FROM customer_history
  WHERE is_current = 'Y' AND c_customer_id IS NOT NULL
),
seen AS (
  SELECT r.C_CUSTOMER_ID AS c_customer_id,
         regexp_replace(f.file_name, '\.[^.]*$', '') AS version, f.arrived_at,
         row_number() OVER (PARTITION BY r.C_CUSTOMER_ID ORDER BY f.arrived_at DESC, regexp_replace(f.file_name, '\.[^.]*$', '') DESC) AS rn
  FROM (SELECT DISTINCT file_id, C_CUSTOMER_ID FROM customer_records WHERE C_CUSTOMER_ID IS NOT NULL) r
  JOIN delivery_files f ON f.file_id = r.file_id AND f.feed = 'customer'
)
SELECT c.c_customer_id, s.version AS last_version, s.arrived_at AS last_arrived_at
FROM cur c LEFT JOIN (SELECT * FROM seen WHERE rn = 1) s ON s.c_customer_id = c.c_customer_id
WHERE s.arrived_at IS NULL OR s.arrived_at < TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 30 DAY
