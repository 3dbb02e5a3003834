SELECT flight_id, departure_airport, arrival_airport, status
FROM flights
ORDER BY actual_departure NULLS LAST, flight_id
