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
)
SELECT flight_id, route_length,
       coalesce(MAP {'SU9': 1864 / 830 * 1.25, '733': 2600 / 807}[aircraft_code], 0) AS fuel_l_km,
       31.2::DOUBLE AS cost_r_l,
       route_length * fuel_l_km * cost_r_l AS fuel_r_plan
FROM routed
WHERE departure_city = 'Anapa'
  AND month(scheduled_departure) IN (12, 1, 2)
  AND status <> 'Cancelled'
