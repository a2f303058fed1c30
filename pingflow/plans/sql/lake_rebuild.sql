SELECT DISTINCT DATE '1970-01-01' + CAST(utc_timestamp // 86400 AS INTEGER) AS date, caid, utc_timestamp, cve_ent,
       CASE WHEN length(cve_mun) < 3 THEN lpad(cve_mun, 3, '0') ELSE cve_mun END AS cve_mun, cvegeo
FROM pings
WHERE utc_timestamp >= 1000000000
  AND utc_timestamp < (make_date(year, month, day) - DATE '1970-01-01' + 1) * 86400
