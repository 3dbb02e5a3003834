SELECT flight_id, departure_airport || ' - ' || arrival_airport AS route FROM flights
