SELECT date, caid, cvegeo AS home FROM (
  SELECT make_date(year, month, day) AS date, caid, cvegeo,
         row_number() OVER (PARTITION BY make_date(year, month, day), caid
                            ORDER BY utc_timestamp, cvegeo) AS r
  FROM pings
  WHERE cvegeo IN (SELECT cvegeo FROM zone_allowlist))
WHERE r = 1
