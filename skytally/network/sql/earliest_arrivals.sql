WITH RECURSIVE home AS (SELECT airport_code FROM airports WHERE city = 'Anapa'),
usable AS (
    SELECT *
    FROM flights
    WHERE status <> 'Cancelled'
      AND arrival_airport IS NOT NULL
      AND scheduled_arrival > scheduled_departure
),
caught (flight_id, airport_code, landing) AS (
    SELECT flight_id, arrival_airport, scheduled_arrival
    FROM usable
    WHERE departure_airport IN (FROM home) AND scheduled_departure >= TIMESTAMP '2017-01-01'
    UNION
    SELECT flight_id, arrival_airport, scheduled_arrival
    FROM usable
    JOIN (SELECT airport_code, min(landing) AS landing FROM caught GROUP BY ALL)
      ON departure_airport = airport_code AND scheduled_departure >= landing + INTERVAL 45 MINUTE
)
SELECT airport_code, min(landing) AS earliest_arrival,
       first(flight_id ORDER BY landing, flight_id) AS last_flight_id
FROM caught
WHERE airport_code NOT IN (FROM home)
GROUP BY ALL
