-- Delivered files no ledger entry consumed (path, size and modification time).
SELECT f.file_id, f.feed, f.file_name, regexp_replace(f.file_name, '\.[^.]*$', '') AS version, f.arrived_at
FROM delivery_files f
WHERE NOT EXISTS (
  SELECT 1 FROM processed_files p
  WHERE p.file_path = f.source_dir || f.file_name AND p.size_bytes = f.size_bytes AND p.modified_at = f.arrived_at
)
