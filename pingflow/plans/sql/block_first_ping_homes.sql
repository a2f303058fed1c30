WITH b AS (
  SELECT make_date(year, month, day) AS date, caid, utc_timestamp AS t, cvegeo
  FROM pings),
block_home AS (
  SELECT date, caid, cvegeo AS home FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, caid ORDER BY t, cvegeo ASC NULLS LAST) AS r
    FROM b)
  WHERE r = 1)
SELECT date, caid, home FROM block_home
