SELECT flight_id,
       CASE WHEN isfinite(a.latitude) THEN radians(a.latitude) END AS latitude,
       CASE WHEN isfinite(a.longitude) THEN radians(a.longitude) END AS longitude
FROM flights
JOIN airports a ON airport_code = departure_airport
