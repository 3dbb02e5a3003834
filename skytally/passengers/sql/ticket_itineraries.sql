WITH trips AS (
    SELECT *, row_number() OVER trip AS n, lag(arrival_airport) OVER trip AS landed_at
    FROM (SELECT DISTINCT * FROM ticket_flights)
    JOIN flights USING (flight_id)
    WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL
    WINDOW trip AS (PARTITION BY ticket_no ORDER BY scheduled_departure, flight_id)
)
SELECT ticket_no, count(*)::INT AS legs,
       string_agg(departure_airport || ' - ' || arrival_airport, ', ' ORDER BY n) AS itinerary,
       min(scheduled_departure) AS first_departure,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS amount,
       (count(*) FILTER (landed_at <> departure_airport))::INT AS breaks,
       count(*) > 1 AND arg_min(departure_airport, n) = arg_max(arrival_airport, n) AS round_trip
FROM trips
GROUP BY ALL
