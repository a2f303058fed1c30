WITH r AS (
  SELECT make_date(year, month, day) AS date, caid, cvegeo AS k,
         row_number() OVER (PARTITION BY year, month, day, caid ORDER BY utc_timestamp, cvegeo) AS rn
  FROM pings WHERE cvegeo IS NOT NULL),
block AS (
  SELECT a.date, a.caid, a.k AS o, b.k AS d
  FROM r a JOIN r b ON a.date = b.date AND a.caid = b.caid AND b.rn = a.rn + 1
  WHERE a.k <> b.k),
block_n AS (SELECT *, count(DISTINCT caid) OVER (PARTITION BY date, o, d) AS n FROM block),
mun AS (SELECT date, caid, substr(o, 1, 5) AS o, substr(d, 1, 5) AS d FROM block_n WHERE n < 10),
mun_n AS (SELECT *, count(DISTINCT caid) OVER (PARTITION BY date, o, d) AS n FROM mun),
state AS (SELECT date, caid, substr(o, 1, 2) AS o, substr(d, 1, 2) AS d FROM mun_n WHERE n < 10),
state_n AS (SELECT *, count(DISTINCT caid) OVER (PARTITION BY date, o, d) AS n FROM state),
country AS (SELECT date, caid, CAST(NULL AS VARCHAR) AS o, CAST(NULL AS VARCHAR) AS d FROM state_n WHERE n < 10),
cells AS (
  SELECT 'block' AS level, date, caid, o, d FROM block
  WHERE (date, o, d) IN (SELECT (date, o, d) FROM block_n WHERE n >= 10)
  UNION ALL
  SELECT 'municipality', date, caid, o, d FROM mun_n WHERE n >= 10
  UNION ALL
  SELECT 'state', date, caid, o, d FROM state_n WHERE n >= 10
  UNION ALL
  SELECT 'country', date, caid, o, d FROM country)
SELECT date, level, o AS origen, d AS destino, count(DISTINCT caid) AS devices, count(*) AS peso
FROM cells GROUP BY date, level, o, d HAVING count(DISTINCT caid) >= 10
