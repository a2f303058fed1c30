SELECT * FROM (SELECT make_date(year, month, day) AS date, caid, utc_timestamp, cve_ent, cve_mun, cvegeo FROM pings)
WHERE utc_timestamp >= (date - DATE '1970-01-01') * 86400 AND utc_timestamp < (date - DATE '1970-01-01') * 86400 + 5 * 3600
