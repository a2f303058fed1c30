SELECT make_date(year, month, day) AS date, caid, utc_timestamp,
       cve_ent || lpad(cve_mun, 3, '0') AS zone
FROM pings WHERE cve_ent IS NOT NULL AND cve_mun IS NOT NULL
