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
    SELECT departure_city, flight_id, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue,
           route_length * MAP {'SU9': 1864 / 830 * 1.25, '733': 2600 / 807}[aircraft_code] * 31.2
               AS fuel_cost
    FROM routed
    JOIN ticket_flights USING (flight_id)
    WHERE status = 'Arrived'
      AND month(scheduled_departure) IN (12, 1, 2)
      AND departure_city IS NOT NULL
      AND fuel_cost IS NOT NULL
    GROUP BY ALL
)
SELECT departure_city, (row_number() OVER weakest_first)::INT AS position,
       flight_id, revenue, fuel_cost, revenue - fuel_cost AS margin
FROM costed
WINDOW weakest_first AS (PARTITION BY departure_city ORDER BY revenue - fuel_cost, flight_id)
QUALIFY position <= 10
