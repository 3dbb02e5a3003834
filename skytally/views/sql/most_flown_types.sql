SELECT aircraft_code, count(*) AS flights
FROM flights
GROUP BY ALL
ORDER BY count(*) DESC, aircraft_code NULLS LAST
LIMIT 3
