SELECT flight_id, departure_airport, arrival_airport, status
FROM flights
WHERE flight_id IN (SELECT flight_id FROM boarding_passes)
