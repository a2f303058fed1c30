WITH h AS (SELECT date, caid, cve_mun AS home FROM (
  SELECT make_date(year, month, day) AS date, caid, cve_mun,
         row_number() OVER (PARTITION BY make_date(year, month, day), caid
                            ORDER BY utc_timestamp, cve_mun ASC NULLS LAST) AS r
  FROM pings)
WHERE r = 1)
SELECT date, home AS cve_mun, count(DISTINCT caid) AS num_dispositivos FROM h GROUP BY date, home
