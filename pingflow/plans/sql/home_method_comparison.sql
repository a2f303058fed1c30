WITH p AS (
  SELECT make_date(year, month, day) AS date, caid, utc_timestamp AS t,
         cve_ent || lpad(cve_mun, 3, '0') AS k
  FROM pings
  WHERE cve_ent IS NOT NULL AND cve_mun IS NOT NULL),
m08 AS (
  SELECT date, lpad(k, 5, '0') AS key, count(*) AS n FROM (
    SELECT date, caid, k, row_number() OVER (
      PARTITION BY date, caid ORDER BY tiempo_total DESC, k) AS r
    FROM (
      SELECT a.date, a.caid, a.k, sum(b.t - a.t) AS tiempo_total
      FROM (SELECT *, row_number() OVER (PARTITION BY date, caid ORDER BY t, k) AS rn
            FROM p WHERE t >= (date - DATE '1970-01-01') * 86400 AND t < (date - DATE '1970-01-01') * 86400 + 8 * 3600) a
      JOIN (SELECT *, row_number() OVER (PARTITION BY date, caid ORDER BY t, k) AS rn
            FROM p WHERE t >= (date - DATE '1970-01-01') * 86400 AND t < (date - DATE '1970-01-01') * 86400 + 8 * 3600) b
        ON a.date = b.date AND a.caid = b.caid AND b.rn = a.rn + 1 AND a.k = b.k
      GROUP BY a.date, a.caid, a.k))
  WHERE r = 1
  GROUP BY date, lpad(k, 5, '0')),
m05 AS (
  SELECT date, lpad(k, 5, '0') AS key, count(*) AS n FROM (
    SELECT date, caid, k, row_number() OVER (
      PARTITION BY date, caid ORDER BY tiempo_total DESC, k) AS r
    FROM (
      SELECT a.date, a.caid, a.k, sum(b.t - a.t) AS tiempo_total
      FROM (SELECT *, row_number() OVER (PARTITION BY date, caid ORDER BY t, k) AS rn
            FROM p WHERE t >= (date - DATE '1970-01-01') * 86400 AND t < (date - DATE '1970-01-01') * 86400 + 5 * 3600) a
      JOIN (SELECT *, row_number() OVER (PARTITION BY date, caid ORDER BY t, k) AS rn
            FROM p WHERE t >= (date - DATE '1970-01-01') * 86400 AND t < (date - DATE '1970-01-01') * 86400 + 5 * 3600) b
        ON a.date = b.date AND a.caid = b.caid AND b.rn = a.rn + 1 AND a.k = b.k
      GROUP BY a.date, a.caid, a.k))
  WHERE r = 1
  GROUP BY date, lpad(k, 5, '0')),
first AS (
  SELECT date, lpad(k, 5, '0') AS key, count(*) AS n FROM (
    SELECT date, k, row_number() OVER (PARTITION BY date, caid ORDER BY t, k) AS r FROM p)
  WHERE r = 1
  GROUP BY date, lpad(k, 5, '0')),
keys AS (
  SELECT date, key FROM m08 UNION SELECT date, key FROM m05 UNION SELECT date, key FROM first)
SELECT keys.date, keys.key AS cve_mun_full,
       coalesce(m08.n, 0) AS num_dispositivos_home_00_08,
       coalesce(m05.n, 0) AS num_dispositivos_home_00_05,
       coalesce(first.n, 0) AS num_dispositivos_home_primero
FROM keys
LEFT JOIN m08 ON m08.date = keys.date AND m08.key = keys.key
LEFT JOIN m05 ON m05.date = keys.date AND m05.key = keys.key
LEFT JOIN first ON first.date = keys.date AND first.key = keys.key
WHERE keys.date IN (SELECT date FROM m08)
