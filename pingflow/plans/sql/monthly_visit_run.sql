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
  GROUP BY b.date, b.caid, h.home, b.cvegeo),
totals AS (
  SELECT strftime(date, '%Y-%m') AS month, home, location, CAST(sum(numpings) AS BIGINT) AS numpings
  FROM visits GROUP BY 1, 2, 3),
denom AS (
  SELECT month, location, sum(numpings) AS total FROM totals GROUP BY 1, 2),
pairs AS (SELECT DISTINCT cvegeo, cluster FROM zone_clusters),
shares AS (
  SELECT t.month, t.home, t.location, t.numpings, c.cluster, d.total
  FROM totals t
  JOIN denom d ON t.month = d.month AND t.location IS NOT DISTINCT FROM d.location
  LEFT JOIN pairs c ON t.home = c.cvegeo)
SELECT month, home, location, numpings, cluster,
       CASE WHEN location IS NOT NULL THEN numpings / total END AS norm_numpings
FROM shares
