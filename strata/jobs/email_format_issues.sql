-- First formatting problem of every delivered address, counted per file.
SELECT file_id, kind, count(*) AS rows FROM (
  SELECT file_id,
    CASE WHEN C_EMAIL_ADDRESS IS NULL THEN 'null'
         WHEN C_EMAIL_ADDRESS = '' THEN 'empty'
         WHEN length(C_EMAIL_ADDRESS) - length(replace(C_EMAIL_ADDRESS, '@', '')) = 0 THEN 'no_at'
         WHEN length(C_EMAIL_ADDRESS) - length(replace(C_EMAIL_ADDRESS, '@', '')) >= 2 THEN 'multiple_at'
         WHEN suffix(C_EMAIL_ADDRESS, '@') THEN 'ends_with_at'
         WHEN C_EMAIL_ADDRESS <> regexp_replace(C_EMAIL_ADDRESS, '^\s+|\s+$', '', 'g') THEN 'space'
         WHEN C_EMAIL_ADDRESS <> lower(C_EMAIL_ADDRESS) THEN 'upper_case'
         ELSE 'ok' END AS kind
  FROM customer_records
) GROUP BY file_id, kind
