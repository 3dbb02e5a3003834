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
),
-- Litres per km of the two types with fuel figures.
fuel (aircraft_code, burn) AS (VALUES ('SU9', 1864 / 830 * 1.25), ('733', 2600 / 807))
SELECT departure_airport, arrival_airport, aircraft_code,
       month(scheduled_departure) IN (12, 1, 2) AS winter, count(*) AS flights,
       coalesce(sum(legs), 0) / sum(size) AS load_factor,
       CASE WHEN sum(takings) > 0
            THEN sum(route_length * burn * 31.2) / (sum(takings) / sum(legs)) / sum(size)
       END AS break_even_load
FROM routed
JOIN fuel USING (aircraft_code)
JOIN sizes USING (aircraft_code)
LEFT JOIN sales USING (flight_id)
WHERE status = 'Arrived' AND route_length IS NOT NULL
GROUP BY ALL
