WITH cabins AS (
    SELECT flight_id, aircraft_code, fare_conditions, count(DISTINCT ticket_no) AS sold
    FROM ticket_flights
    JOIN flights USING (flight_id)
    WHERE status <> 'Cancelled' AND fare_conditions IN ('Economy', 'Comfort', 'Business')
    GROUP BY ALL
)
SELECT flight_id, c.fare_conditions, sold,
       count(*) FILTER (s.fare_conditions = c.fare_conditions) AS seats,
       sold - count(*) FILTER (s.fare_conditions = c.fare_conditions) AS excess
FROM cabins c
JOIN seats s USING (aircraft_code)
GROUP BY flight_id, c.fare_conditions, sold
HAVING excess > 0
