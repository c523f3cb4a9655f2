-- Batch version of every delivered file: its name without the last extension.
SELECT file_id, regexp_replace(file_name, '\.[^.]*$', '') AS version FROM delivery_files
