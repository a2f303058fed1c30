WITH b AS (
  SELECT make_date(year, month, day) AS date, caid, utc_timestamp AS t, cvegeo
  FROM pings),
homes AS (
  SELECT date, caid, cvegeo AS home FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, caid ORDER BY t, cvegeo ASC NULLS LAST) AS r
    FROM b)
  WHERE r = 1),
big AS (
  SELECT date, home FROM homes WHERE home IS NOT NULL
  GROUP BY date, home HAVING count(*) >= 50),
residents AS (
  SELECT h.date, h.caid, h.home FROM homes h JOIN big g ON h.date = g.date AND h.home = g.home),
rp AS (
  SELECT b.*, r.home FROM b JOIN residents r ON b.date = r.date AND b.caid = r.caid),
t0 AS (SELECT date, min(t) AS t0 FROM rp GROUP BY date),
cells AS (
  SELECT rp.date, (rp.t - t0.t0) // 300 AS bucket, rp.cvegeo AS zone, rp.home, rp.caid
  FROM rp JOIN t0 ON rp.date = t0.date
  WHERE rp.cvegeo IS NOT NULL AND rp.t - t0.t0 < 287 * 300),
occ AS (
  SELECT date, CAST(bucket AS BIGINT) AS bucket, zone, home, count(*) AS numdev
  FROM cells GROUP BY date, bucket, zone, home),
kept AS (
  SELECT o.* FROM occ o
  WHERE (SELECT sum(numdev) FROM occ x
         WHERE x.date = o.date AND x.bucket = o.bucket AND x.zone = o.zone) > 1),
net AS (
  SELECT a.date, a.home AS home1, c.home AS home2, a.zone AS contact,
         CAST(sum(a.numdev * c.numdev) AS BIGINT) AS count
  FROM kept a JOIN kept c
    ON a.date = c.date AND a.bucket = c.bucket AND a.zone = c.zone AND a.home >= c.home
  GROUP BY a.date, a.home, c.home, a.zone)
SELECT * FROM kept
