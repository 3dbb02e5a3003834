SELECT fare_conditions, count(*) AS cnt
FROM seats
WHERE aircraft_code = 'SU9'
GROUP BY ALL
ORDER BY cnt DESC, fare_conditions NULLS LAST
LIMIT 1
