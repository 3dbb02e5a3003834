-- The map holds litres per km of the two types with fuel figures.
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
scenarios AS (
    SELECT departure_airport, arrival_airport, unnest([30, 39, 48, 60]) AS price,
           (SELECT coalesce(sum(amount), 0) FROM ticket_flights l WHERE l.flight_id = f.flight_id)
               AS revenue,
           route_length * MAP {'SU9': 1864 / 830 * 1.25, '733': 2600 / 807}[aircraft_code] / 1.25
               AS kg
    FROM routed f
    WHERE status = 'Arrived' AND kg IS NOT NULL
)
SELECT departure_airport, arrival_airport, price, count(*) AS flights,
       count(*) FILTER (revenue < kg * price) AS loss_flights,
       sum(revenue) - sum(kg * price) AS margin,
       sum(revenue) / nullif(sum(kg), 0) AS break_even_price
FROM scenarios
GROUP BY ALL
