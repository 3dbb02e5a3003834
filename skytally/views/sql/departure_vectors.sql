WITH angles AS (
    SELECT airport_code,
           CASE WHEN isfinite(latitude) THEN radians(latitude) END AS north,
           CASE WHEN isfinite(longitude) THEN radians(longitude) END AS east
    FROM airports
)
SELECT flight_id, cos(north) * cos(east) AS x, cos(north) * sin(east) AS y, sin(north) AS z
FROM flights
JOIN angles ON airport_code = departure_airport
