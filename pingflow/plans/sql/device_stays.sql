WITH p AS (
  SELECT DISTINCT caid, utc_timestamp AS t, cve_ent || lpad(cve_mun, 3, '0') AS zone
  FROM pings
  WHERE cve_ent IS NOT NULL AND cve_mun IS NOT NULL AND utc_timestamp >= 1000000000
    AND utc_timestamp < (make_date(year, month, day) - DATE '1970-01-01' + 1) * 86400),
-- Rows of one stay have the same difference between their rank among all rows and among those of the zone.
r AS (
  SELECT *, row_number() OVER (PARTITION BY caid ORDER BY t, zone)
            - row_number() OVER (PARTITION BY caid, zone ORDER BY t) AS stay
  FROM p),
s AS (
  SELECT caid, zone, min(t) AS start_ts, max(t) AS end_ts, count(*) AS pings
  FROM r GROUP BY caid, zone, stay)
SELECT *, lead(zone) OVER w AS next_zone, lead(start_ts) OVER w AS next_start
FROM s WINDOW w AS (PARTITION BY caid ORDER BY start_ts, end_ts, zone)
