WITH s AS (SELECT make_date(year, month, day) AS date, caid, utc_timestamp, cve_ent, cve_mun, cvegeo FROM pings),
d AS (SELECT date, count(*) AS n FROM (SELECT DISTINCT * FROM s) GROUP BY date)
SELECT s.date, count(*) AS rows, count(*) - max(d.n) AS repeated_rows,
       count(DISTINCT caid) AS devices,
       count(*) FILTER (WHERE cve_ent IS NULL OR cve_mun IS NULL) AS unlocated,
       count(*) FILTER (WHERE cvegeo IS NULL) AS no_block,
       count(*) FILTER (WHERE cve_mun IS NOT NULL AND length(cve_mun) <> 3) AS unpadded_mun,
       count(*) FILTER (WHERE cve_ent IS NOT NULL AND cve_mun IS NOT NULL AND cvegeo IS NOT NULL
                        AND substr(cvegeo, 1, 5) <> cve_ent || lpad(cve_mun, 3, '0')) AS block_mismatch,
       count(*) FILTER (WHERE utc_timestamp < (s.date - DATE '1970-01-01') * 86400
                        AND utc_timestamp >= 1000000000) AS late,
       count(*) FILTER (WHERE utc_timestamp < 1000000000
                        OR utc_timestamp >= (s.date - DATE '1970-01-01' + 1) * 86400) AS broken_clock
FROM s JOIN d ON s.date = d.date GROUP BY s.date
