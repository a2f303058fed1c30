WITH homes AS (
  WITH p AS (
    SELECT make_date(year, month, day) AS date, caid, utc_timestamp AS t,
           cve_ent || lpad(cve_mun, 3, '0') AS k
    FROM pings
    WHERE cve_ent IS NOT NULL AND cve_mun IS NOT NULL),
  night AS (
    SELECT * FROM p WHERE t >= (date - DATE '1970-01-01') * 86400 AND t < (date - DATE '1970-01-01') * 86400 + 5 * 3600),
  seq AS (
    SELECT date, caid, t, k,
           row_number() OVER (PARTITION BY date, caid ORDER BY t, k) AS rn
    FROM night),
  pairs AS (
    SELECT a.date, a.caid, a.k, b.t - a.t AS gap
    FROM seq a JOIN seq b
      ON a.date = b.date AND a.caid = b.caid AND b.rn = a.rn + 1 AND a.k = b.k),
  dwell AS (
    SELECT date, caid, k, CAST(sum(gap) AS BIGINT) AS tiempo_total
    FROM pairs GROUP BY date, caid, k),
  dwell_home AS (
    SELECT date, caid, k FROM (
      SELECT *, row_number() OVER (PARTITION BY date, caid ORDER BY tiempo_total DESC, k) AS r
      FROM dwell) WHERE r = 1),
  first_home AS (
    SELECT date, caid, k FROM (
      SELECT *, row_number() OVER (PARTITION BY date, caid ORDER BY t, k) AS r FROM p)
    WHERE r = 1),
  hybrid AS (
    SELECT date, caid, k FROM dwell_home
    UNION ALL
    SELECT f.date, f.caid, f.k FROM first_home f
    WHERE NOT EXISTS (
      SELECT 1 FROM dwell_home d WHERE d.date = f.date AND d.caid = f.caid))
  SELECT date, k AS cve_mun_full, count(*) AS num_dispositivos
  FROM hybrid GROUP BY date, k),
split AS (
  WITH f AS (
    SELECT make_date(year, month, day) AS date, caid, min(utc_timestamp) AS t
    FROM pings WHERE cve_ent IS NOT NULL AND cve_mun IS NOT NULL
    GROUP BY 1, 2)
  SELECT date AS fecha,
         count(*) FILTER (WHERE t < (date - DATE '1970-01-01') * 86400 + 8 * 3600) AS antes_08,
         count(*) FILTER (WHERE t >= (date - DATE '1970-01-01') * 86400 + 8 * 3600) AS despues_08
  FROM f GROUP BY date),
od AS (
  WITH p AS (
    SELECT make_date(year, month, day) AS date, caid, utc_timestamp AS t,
           cve_ent || '_' || cve_mun AS k
    FROM pings
    WHERE cve_ent IS NOT NULL AND cve_mun IS NOT NULL),
  r AS (SELECT *, row_number() OVER (PARTITION BY date, caid ORDER BY t, k) AS rn FROM p),
  moves AS (
    SELECT a.date, a.caid, a.k AS origen, b.k AS destino
    FROM r a JOIN r b ON a.date = b.date AND a.caid = b.caid AND b.rn = a.rn + 1
    WHERE a.k <> b.k)
  SELECT date, origen, destino, count(*) AS peso FROM moves GROUP BY date, origen, destino),
h AS (SELECT date, CAST(sum(num_dispositivos) AS BIGINT) AS devices, count(*) AS home_zones FROM homes GROUP BY date),
e AS (SELECT date, count(*) AS edges, CAST(sum(peso) AS BIGINT) AS transitions FROM od GROUP BY date),
n AS (
  SELECT date, count(DISTINCT zone) AS flow_zones
  FROM (SELECT date, origen AS zone FROM od UNION ALL SELECT date, destino FROM od) GROUP BY date)
SELECT h.date, devices, home_zones, antes_08, despues_08,
       coalesce(edges, 0) AS edges, coalesce(transitions, 0) AS transitions, coalesce(flow_zones, 0) AS flow_zones
FROM h JOIN split ON split.fecha = h.date LEFT JOIN e ON e.date = h.date LEFT JOIN n ON n.date = h.date
