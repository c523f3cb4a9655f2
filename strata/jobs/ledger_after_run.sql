-- Ledger entries a customer run at 2024-04-01 00:00:00 UTC adds (next run id).
SELECT (SELECT max(run_id) + 1 FROM processed_files) AS run_id, 'customer_staging' AS job_name,
       f.source_dir || f.file_name AS file_path, f.size_bytes, f.arrived_at AS modified_at,
       TIMESTAMPTZ '2024-04-01 00:00:00+00' AS processed_at
FROM delivery_files f
WHERE f.feed = 'customer' AND NOT EXISTS (
  SELECT 1 FROM processed_files p
  WHERE p.file_path = f.source_dir || f.file_name AND p.size_bytes = f.size_bytes AND p.modified_at = f.arrived_at
)
