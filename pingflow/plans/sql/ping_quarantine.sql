SELECT * FROM (
  SELECT *, CASE
    WHEN utc_timestamp < 1000000000 OR utc_timestamp >= (date - DATE '1970-01-01' + 1) * 86400 THEN 'clock'
    WHEN cve_ent IS NOT NULL AND NOT regexp_full_match(cve_ent, '[0-9]{2}') THEN 'ent_format'
    WHEN cve_mun IS NOT NULL AND NOT regexp_full_match(cve_mun, '[0-9]{3}') THEN 'mun_format'
    WHEN cvegeo IS NOT NULL AND NOT regexp_full_match(cvegeo, '[0-9]{12}[0-9A]') THEN 'block_format'
    WHEN cve_ent IS NOT NULL AND cve_mun IS NOT NULL AND cvegeo IS NOT NULL
         AND NOT starts_with(cvegeo, cve_ent || cve_mun) THEN 'block_mismatch'
  END AS reason
  FROM (SELECT make_date(year, month, day) AS date, caid, utc_timestamp, cve_ent, cve_mun, cvegeo FROM pings))
WHERE reason IS NOT NULL
