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
flown AS (
    SELECT aircraft_code, route_length AS km,
           epoch(actual_arrival - actual_departure) / 60 AS minutes
    FROM routed
    WHERE status = 'Arrived'
      AND aircraft_code IS NOT NULL
      AND departure_airport <> arrival_airport
      AND km IS NOT NULL
      AND minutes > 0
      AND minutes < 1440
)
SELECT aircraft_code, count(*) AS flights, regr_intercept(minutes, km) AS base_minutes,
       regr_slope(minutes, km) AS minutes_per_km,
       CASE WHEN minutes_per_km > 0.001 THEN 60 / minutes_per_km END AS speed_kmh
FROM flown
GROUP BY aircraft_code
HAVING count(*) >= 3 AND max(km) - min(km) > 1
