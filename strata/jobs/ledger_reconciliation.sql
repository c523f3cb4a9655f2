-- Ledger entries for vanished paths, changed files and repeated records.
WITH listed AS (SELECT source_dir || file_name AS file_path, size_bytes, arrived_at FROM delivery_files),
per_path AS (SELECT file_path, count(*) AS entries FROM processed_files GROUP BY file_path)
SELECT file_path, 'missing' AS issue, entries FROM per_path
WHERE file_path NOT IN (SELECT file_path FROM listed)
UNION ALL
SELECT file_path, 'changed' AS issue, entries FROM per_path pp
WHERE file_path IN (SELECT file_path FROM listed)
  AND NOT EXISTS (SELECT 1 FROM processed_files p JOIN listed l
                  ON l.file_path = p.file_path AND l.size_bytes = p.size_bytes AND l.arrived_at = p.modified_at
                  WHERE p.file_path = pp.file_path)
UNION ALL
SELECT file_path, 'repeated' AS issue, max(n) AS entries FROM (
  SELECT file_path, count(*) AS n FROM processed_files GROUP BY file_path, size_bytes, modified_at HAVING count(*) > 1
) GROUP BY file_path
