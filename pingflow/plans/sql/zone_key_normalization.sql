SELECT DISTINCT cve_ent || cve_mun AS raw_key, lpad(cve_ent || cve_mun, 5, '0') AS key5
FROM pings WHERE cve_ent IS NOT NULL AND cve_mun IS NOT NULL
