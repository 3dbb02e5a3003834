SELECT flight_id, departure_airport, arrival_airport
FROM flights
WHERE arrival_airport NOT IN (SELECT airport_code FROM airports WHERE city = 'Moscow')
