WITH RECURSIVE places AS (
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
links AS (
    SELECT departure_airport, arrival_airport, route_length
    FROM routed
    WHERE status <> 'Cancelled' AND route_length IS NOT NULL
    UNION
    SELECT airport_code, airport_code, 0 FROM airports
),
-- No shortest chain has more links than there are airports.
chains (origin, destination, km, hops) AS (
    SELECT airport_code, airport_code, 0::DOUBLE, 0 FROM airports WHERE city = 'Anapa'
    UNION ALL
    SELECT origin, arrival_airport, min(km + route_length), hops + 1
    FROM chains
    JOIN links ON departure_airport = destination
    WHERE hops < (SELECT count(*) FROM airports)
    GROUP BY origin, arrival_airport, hops
)
SELECT origin, destination, min(km) AS network_km,
       2 * 6382.795 * atan2(
           list_distance(a.point, b.point), list_distance(a.point, [-x FOR x IN b.point])
       ) AS direct_km
FROM chains
JOIN places a ON a.airport_code = origin
JOIN places b ON b.airport_code = destination
WHERE origin <> destination
GROUP BY origin, destination, a.point, b.point
