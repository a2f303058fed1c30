WITH b AS (
  SELECT make_date(year, month, day) AS date, caid, utc_timestamp AS t, cvegeo
  FROM pings),
block_home AS (
  SELECT date, caid, cvegeo AS home FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, caid ORDER BY t, cvegeo ASC NULLS LAST) AS r
    FROM b)
  WHERE r = 1),
sizes AS (
  SELECT date, home FROM block_home WHERE home IS NOT NULL
  GROUP BY date, home HAVING count(*) >= 50)
SELECT h.date, h.caid, h.home FROM block_home h JOIN sizes s ON h.date = s.date AND h.home = s.home
