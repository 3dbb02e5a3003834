WITH places AS (
    SELECT airport_code, city,
           CASE WHEN isfinite(latitude) AND isfinite(longitude) THEN [
               cos(radians(latitude)) * cos(radians(longitude)),
               cos(radians(latitude)) * sin(radians(longitude)),
               sin(radians(latitude))
           ] END AS point
    FROM airports
),
routed AS (
    SELECT f.*, a.city AS departure_city, b.city AS arrival_city,
           2 * 6382.795 * atan2(
               list_distance(a.point, b.point), list_distance(a.point, [-x FOR x IN b.point])
           ) AS route_length
    FROM flights f
    JOIN places a ON a.airport_code = f.departure_airport
    JOIN places b ON b.airport_code = f.arrival_airport
),
sizes AS (SELECT aircraft_code, count(*) AS size FROM seats GROUP BY ALL),
sales AS (
    SELECT flight_id, count(*) AS legs, sum(amount) AS takings FROM ticket_flights GROUP BY ALL
)
SELECT aircraft_code, date_trunc('month', scheduled_departure)::DATE AS month, count(*) AS flights,
       sum(greatest(epoch(actual_arrival - actual_departure), 0)) / 3600 AS hours,
       sum(route_length * size) AS seat_km,
       sum(route_length * coalesce(legs, 0)) AS passenger_km,
       coalesce(sum(takings), 0)::DECIMAL(20, 2) AS revenue,
       passenger_km / nullif(seat_km, 0) AS load_factor,
       revenue / nullif(passenger_km, 0) AS revenue_per_km
FROM routed
JOIN sizes USING (aircraft_code)
LEFT JOIN sales USING (flight_id)
WHERE status = 'Arrived' AND route_length IS NOT NULL
GROUP BY aircraft_code, month
