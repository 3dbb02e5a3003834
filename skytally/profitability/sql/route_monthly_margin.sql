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
costed AS (
    SELECT departure_airport, arrival_airport, scheduled_departure,
           (SELECT coalesce(sum(amount), 0) FROM ticket_flights l WHERE l.flight_id = f.flight_id)
               AS takings,
           route_length * MAP {'SU9': 1864 / 830 * 1.25, '733': 2600 / 807}[aircraft_code] * 31.2
               AS cost
    FROM routed f
    WHERE status = 'Arrived' AND cost IS NOT NULL
),
months AS (
    SELECT departure_airport, arrival_airport,
           date_trunc('month', scheduled_departure)::DATE AS month,
           count(*) AS flights, count(*) FILTER (takings < cost) AS loss_flights,
           sum(takings)::DECIMAL(20, 2) AS revenue, sum(cost) AS fuel_cost,
           sum(takings) - sum(cost) AS margin
    FROM costed
    GROUP BY ALL
)
SELECT m.*, earlier.margin AS margin_year_before
FROM months m
LEFT JOIN months earlier
  ON earlier.departure_airport = m.departure_airport
 AND earlier.arrival_airport = m.arrival_airport
 AND earlier.month = m.month - INTERVAL 1 YEAR
