WITH sales AS (
    SELECT nullif(regexp_extract(timezone, '[^/]+'), '') AS world_part, city,
           year(scheduled_departure)::INT AS year, fare_conditions, flight_id, amount
    FROM ticket_flights
    JOIN flights USING (flight_id)
    JOIN airports ON airport_code = departure_airport
    WHERE status <> 'Cancelled'
)
SELECT (4 - bit_count(grouping(world_part, city, year, fare_conditions)))::INT AS level,
       world_part, city, year, fare_conditions,
       count(*) AS sold, count(DISTINCT flight_id) AS flights,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
FROM sales
GROUP BY ROLLUP (world_part, city, year, fare_conditions)
HAVING sold > 0
