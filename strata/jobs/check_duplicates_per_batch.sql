-- Per customer file: rows minus distinct rows before de-duplication.
WITH d AS (SELECT file_id, count(*) AS n FROM (SELECT DISTINCT * FROM customer_records) GROUP BY file_id),
r AS (SELECT file_id, count(*) AS n FROM customer_records GROUP BY file_id)
SELECT f.file_id, coalesce(r.n - d.n, 0) AS duplicate_rows, coalesce(r.n - d.n, 0) = 0 AS passed
FROM delivery_files f LEFT JOIN r ON r.file_id = f.file_id LEFT JOIN d ON d.file_id = f.file_id
WHERE f.feed = 'customer'
