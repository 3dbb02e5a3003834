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
smaller AS (SELECT fare_conditions FROM seats WHERE aircraft_code = 'SU9')
SELECT flight_id,
       count(*) FILTER (fare_conditions = 'Business') AS cnt_business,
       count(*) FILTER (fare_conditions IS DISTINCT FROM 'Business') AS cnt_other,
       route_length,
       route_length * (2600 / 807 - 1864 / 830 * 1.25) * 31.2 AS saving
FROM routed
JOIN ticket_flights USING (flight_id)
WHERE status = 'Arrived'
  AND aircraft_code = '733'
  AND route_length <= (SELECT "range" FROM aircrafts WHERE aircraft_code = 'SU9')
GROUP BY flight_id, route_length
HAVING cnt_business <= (SELECT count(*) FROM smaller WHERE fare_conditions = 'Business')
   AND cnt_other <= (SELECT count(*) FROM smaller WHERE fare_conditions = 'Economy')
