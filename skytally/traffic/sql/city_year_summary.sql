WITH events AS (
    SELECT 'arrival' AS kind, arrival_airport AS airport_code, actual_arrival AS time FROM flights
    UNION ALL
    SELECT 'departure', departure_airport, actual_departure FROM flights
    UNION ALL
    SELECT 'cancellation', departure_airport, scheduled_departure
    FROM flights
    WHERE status = 'Cancelled'
)
SELECT city, year(time)::INT AS year,
       count(*) FILTER (kind = 'arrival') AS arrivals,
       count(*) FILTER (kind = 'departure') AS departures,
       count(*) FILTER (kind = 'departure' AND month(time) IN (12, 1, 2)) AS winter_departures,
       count(*) FILTER (kind = 'cancellation') AS cancellations
FROM events
JOIN airports USING (airport_code)
WHERE city IS NOT NULL AND time IS NOT NULL
GROUP BY ALL
