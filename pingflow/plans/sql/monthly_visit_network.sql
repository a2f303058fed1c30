WITH b AS (
  SELECT make_date(year, month, day) AS date, caid, utc_timestamp AS t, cvegeo
  FROM pings),
homes AS (
  SELECT date, caid, cvegeo AS home FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, caid ORDER BY t, cvegeo ASC NULLS LAST) AS r
    FROM b WHERE cvegeo IN (SELECT cvegeo FROM zone_allowlist))
  WHERE r = 1),
visits AS (
  SELECT b.date, b.caid, strftime(b.date, '%d') AS day, h.home, b.cvegeo AS location,
         count(b.cvegeo) AS numpings
  FROM b JOIN homes h ON b.date = h.date AND b.caid = h.caid
  GROUP BY b.date, b.caid, h.home, b.cvegeo)
SELECT date, caid, day, home, location, numpings FROM visits
