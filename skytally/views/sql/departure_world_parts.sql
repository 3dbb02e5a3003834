SELECT flight_id, regexp_extract(timezone, '[^/]+') AS world_part
FROM flights
JOIN airports ON airport_code = departure_airport
WHERE world_part <> ''
