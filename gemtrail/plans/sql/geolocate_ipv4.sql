-- Location of each distinct IPv4 event address by a plain BETWEEN over the range table.
WITH ips AS (
  SELECT DISTINCT ip FROM shop_events WHERE regexp_matches(ip, '^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$')
),
parts AS (
  SELECT ip, CAST(string_split(ip, '.') AS BIGINT[]) AS p FROM ips
),
numbered AS (
  SELECT ip, p[1] * 16777216 + p[2] * 65536 + p[3] * 256 + p[4] AS n FROM parts
  WHERE p[1] <= 255 AND p[2] <= 255 AND p[3] <= 255 AND p[4] <= 255
),
hits AS (
  SELECT n.ip, arg_max(r, r.ip_from) AS r
  FROM numbered n JOIN geo_ranges_v4 r ON n.n BETWEEN r.ip_from AND r.ip_to
  GROUP BY n.ip
)
SELECT n.ip,
  coalesce(h.r.country_code, '-') AS country_code, coalesce(h.r.country_name, '-') AS country_name,
  coalesce(h.r.region_name, '-') AS region_name, coalesce(h.r.city_name, '-') AS city_name,
  coalesce(h.r.latitude, 0.0) AS latitude, coalesce(h.r.longitude, 0.0) AS longitude,
  coalesce(h.r.zip_code, '-') AS zip_code, coalesce(h.r.time_zone, '-') AS time_zone
FROM numbered n LEFT JOIN hits h ON h.ip = n.ip
