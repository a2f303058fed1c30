SELECT DISTINCT make_date(year, month, day) AS date FROM pings
WHERE make_date(year, month, day) BETWEEN DATE '2020-03-01' AND DATE '2020-04-30'
