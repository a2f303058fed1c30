SELECT make_date(year, month, day) AS date, caid, utc_timestamp,
       cve_ent || lpad(cve_mun, 3, '0') AS "full", cve_ent || '_' || cve_mun AS underscore,
       cve_mun AS municipality, cvegeo AS block
FROM pings
