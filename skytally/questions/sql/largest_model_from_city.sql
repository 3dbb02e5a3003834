SELECT any_value(model) AS model
FROM aircrafts
JOIN seats USING (aircraft_code)
WHERE aircraft_code IN (
    SELECT aircraft_code
    FROM flights
    WHERE departure_airport IN (SELECT airport_code FROM airports WHERE city = 'Anapa')
)
GROUP BY aircraft_code
ORDER BY count(*) DESC, 1 NULLS LAST
LIMIT 1
