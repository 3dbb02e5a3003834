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
-- Litres per km and tank litres of the two types with fuel figures.
fuel (aircraft_code, burn, tank) AS (
    VALUES ('SU9', 1864 / 830 * 1.25, 15805), ('733', 2600 / 807, 20102)
)
SELECT departure_airport, arrival_airport, aircraft_code, count(*) AS flights, route_length,
       route_length * coalesce(burn, 0) AS fuel_l,
       (route_length > "range") IS TRUE AS over_range,
       (route_length * burn > tank) IS TRUE AS over_tank
FROM routed
JOIN aircrafts USING (aircraft_code)
LEFT JOIN fuel USING (aircraft_code)
WHERE status <> 'Cancelled' AND (over_range OR over_tank)
GROUP BY ALL
