WITH b AS (
  SELECT make_date(year, month, day) AS date, caid, utc_timestamp AS t, cvegeo FROM pings),
homes AS (
  SELECT date, caid, left(cvegeo, 5) AS home_mun FROM (
    SELECT *, row_number() OVER (PARTITION BY date, caid ORDER BY t, cvegeo ASC NULLS LAST) AS r FROM b)
  WHERE r = 1),
n AS (
  SELECT b.cvegeo, h.home_mun, count(*) AS numpings FROM b JOIN homes h ON b.date = h.date AND b.caid = h.caid
  WHERE b.cvegeo IN (SELECT cvegeo FROM zone_allowlist) GROUP BY ALL)
SELECT cvegeo, home_mun, numpings, numpings / sum(numpings) OVER (PARTITION BY cvegeo) AS share FROM n
