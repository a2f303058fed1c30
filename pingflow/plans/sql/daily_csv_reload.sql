WITH p AS (
  SELECT make_date(year, month, day) AS date, caid, utc_timestamp AS t,
         cve_ent || lpad(cve_mun, 3, '0') AS k
  FROM pings
  WHERE cve_ent IS NOT NULL AND cve_mun IS NOT NULL),
first_home AS (
  SELECT date, caid, k FROM (
    SELECT *, row_number() OVER (PARTITION BY date, caid ORDER BY t, k) AS r FROM p)
  WHERE r = 1)
SELECT date, k AS cve_mun_full, count(*) AS num_dispositivos
FROM first_home GROUP BY date, k
