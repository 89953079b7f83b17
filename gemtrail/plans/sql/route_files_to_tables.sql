-- Target table of each notified file: the base name without its last extension.
WITH f AS (
  SELECT DISTINCT bucket, object_name, regexp_extract(object_name, '([^/]*)$', 1) AS base FROM file_notices
)
SELECT bucket, object_name,
       CASE WHEN regexp_matches(base, '^.+\.[^.]*$') THEN regexp_extract(base, '^(.+)\.[^.]*$', 1) ELSE base END AS table_name
FROM f
