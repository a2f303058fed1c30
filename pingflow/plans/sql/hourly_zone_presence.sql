SELECT make_date(year, month, day) AS date,
       CAST((utc_timestamp - CAST(epoch(make_date(year, month, day)) AS BIGINT)) // 3600 AS INT) AS hour,
       cve_ent || lpad(cve_mun, 3, '0') AS cve_mun_full, count(DISTINCT caid) AS devices
FROM pings
WHERE cve_ent IS NOT NULL AND cve_mun IS NOT NULL
  AND utc_timestamp >= CAST(epoch(make_date(year, month, day)) AS BIGINT)
  AND utc_timestamp < CAST(epoch(make_date(year, month, day)) AS BIGINT) + 86400
GROUP BY ALL
