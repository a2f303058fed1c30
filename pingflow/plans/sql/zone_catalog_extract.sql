SELECT DISTINCT cvegeo FROM pings WHERE cvegeo IS NOT NULL
