SELECT make_date(year, month, day) AS date, caid, utc_timestamp, cve_ent, cve_mun, cvegeo FROM pings
