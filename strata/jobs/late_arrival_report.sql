-- Files that arrived after a file of the same feed and region with a greater version.
WITH f AS (
  SELECT file_id, feed, arrived_at, regexp_replace(file_name, '\.[^.]*$', '') AS version,
         regexp_extract(regexp_replace(file_name, '\.[^.]*$', ''), '(^|_)(r[0-9]{3})(_|$)', 2) AS region
  FROM delivery_files
)
SELECT a.file_id, a.version, max(b.version) AS lead_version,
       CAST(floor(epoch_us(a.arrived_at) / 1000000.0 - epoch_us(min(b.arrived_at)) / 1000000.0) AS BIGINT) AS seconds_late
FROM f a JOIN f b ON a.feed = b.feed AND a.region = b.region AND b.version > a.version AND b.arrived_at < a.arrived_at
GROUP BY a.file_id, a.version, a.arrived_at
