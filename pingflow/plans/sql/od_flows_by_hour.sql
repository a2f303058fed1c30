WITH p AS (
  SELECT make_date(year, month, day) AS date, caid, utc_timestamp AS t, cve_ent || '_' || cve_mun AS z
  FROM pings WHERE cve_ent IS NOT NULL AND cve_mun IS NOT NULL),
s AS (
  SELECT date, t, z, lag(z) OVER (PARTITION BY date, caid ORDER BY t, z) AS origen FROM p)
SELECT date, CASE WHEN t >= epoch(date) AND t < epoch(date) + 86400 THEN CAST((t - CAST(epoch(date) AS BIGINT)) // 3600 AS INT) END AS hour,
       origen, z AS destino, count(*) AS peso
FROM s WHERE origen <> z GROUP BY ALL
