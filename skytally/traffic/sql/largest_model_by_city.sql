WITH types AS (
    SELECT aircraft_code, model, count(*) AS seats
    FROM aircrafts
    JOIN seats USING (aircraft_code)
    GROUP BY ALL
)
SELECT city, aircraft_code, model, seats, count(*) AS flights
FROM flights
JOIN types USING (aircraft_code)
JOIN airports ON airport_code = departure_airport
WHERE city IS NOT NULL
GROUP BY city, aircraft_code, model, seats
QUALIFY rank() OVER (PARTITION BY city ORDER BY seats DESC, model NULLS LAST, aircraft_code) = 1
