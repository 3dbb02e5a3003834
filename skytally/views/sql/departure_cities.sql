SELECT flight_id, departure_airport, city AS departure_city
FROM flights
JOIN airports ON airport_code = departure_airport
