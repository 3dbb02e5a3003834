WITH cabins AS (
    SELECT aircraft_code, fare_conditions, count(*) AS size
    FROM seats
    WHERE fare_conditions IN ('Economy', 'Comfort', 'Business')
    GROUP BY ALL
),
flown AS (
    SELECT flight_id, departure_airport, arrival_airport,
           month(scheduled_departure) IN (12, 1, 2) AS winter, fare_conditions, size,
           count(ticket_no) AS legs, avg(coalesce(amount, 0)) AS mean_fare
    FROM flights
    JOIN cabins USING (aircraft_code)
    LEFT JOIN ticket_flights USING (flight_id, fare_conditions)
    WHERE status = 'Arrived'
    GROUP BY ALL
)
SELECT departure_airport, arrival_airport, winter, fare_conditions, count(*) AS flights,
       sum(size)::BIGINT AS seats, sum(legs)::BIGINT AS sold, sum(legs) / sum(size) AS load_factor,
       sum(greatest(size - legs, 0) * mean_fare) AS empty_seat_value
FROM flown
GROUP BY ALL
