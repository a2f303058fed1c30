SELECT make_date(year, month, day) AS date, caid, utc_timestamp, cvegeo
FROM pings WHERE cvegeo IN (SELECT cvegeo FROM zone_allowlist)
