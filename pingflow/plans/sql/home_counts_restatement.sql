WITH p AS (
  SELECT CAST(to_timestamp(utc_timestamp) AT TIME ZONE 'UTC' AS DATE) AS date,
         make_date(year, month, day) AS arrived, caid, utc_timestamp AS t,
         cve_ent || lpad(cve_mun, 3, '0') AS k
  FROM pings
  WHERE cve_ent IS NOT NULL AND cve_mun IS NOT NULL AND utc_timestamp >= 1000000000
    AND utc_timestamp < (make_date(year, month, day) - DATE '1970-01-01' + 1) * 86400),
states AS (SELECT DISTINCT date, arrived AS as_of FROM p),
known AS (SELECT s.as_of, p.* FROM states s JOIN p ON p.date = s.date AND p.arrived <= s.as_of),
night AS (
  SELECT *, row_number() OVER (PARTITION BY date, as_of, caid ORDER BY t, k) AS rn
  FROM known WHERE t < (date - DATE '1970-01-01') * 86400 + 5 * 3600),
dwell AS (
  SELECT a.date, a.as_of, a.caid, a.k, sum(b.t - a.t) AS total
  FROM night a JOIN night b
    ON a.date = b.date AND a.as_of = b.as_of AND a.caid = b.caid AND b.rn = a.rn + 1 AND a.k = b.k
  GROUP BY ALL),
candidates AS (
  SELECT date, as_of, caid, k, 0 AS source, -total AS rank FROM dwell
  UNION ALL
  SELECT date, as_of, caid, k, 1, t FROM known),
homes AS (
  SELECT date, as_of, caid, k FROM candidates
  QUALIFY row_number() OVER (PARTITION BY date, as_of, caid ORDER BY source, rank, k) = 1)
SELECT date, as_of, k AS cve_mun_full, count(*) AS num_dispositivos
FROM homes GROUP BY date, as_of, k
