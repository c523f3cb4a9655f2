-- Stated record counts against what arrived.
WITH rec AS (SELECT file_id, count(*) AS n FROM customer_records GROUP BY file_id),
lin AS (SELECT file_id, count(*) AS n FROM customer_lines GROUP BY file_id)
SELECT f.file_id, f.feed, f.stated_records AS stated,
       coalesce(CASE WHEN f.feed = 'customer' THEN rec.n WHEN f.feed = 'customer_web' THEN lin.n END, 0) AS actual,
       CASE WHEN f.stated_records IS NULL THEN NULL
            ELSE f.stated_records = coalesce(CASE WHEN f.feed = 'customer' THEN rec.n WHEN f.feed = 'customer_web' THEN lin.n END, 0) END AS matches
FROM delivery_files f LEFT JOIN rec ON rec.file_id = f.file_id LEFT JOIN lin ON lin.file_id = f.file_id
