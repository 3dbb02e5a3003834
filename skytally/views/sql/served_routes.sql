SELECT DISTINCT departure_airport, arrival_airport FROM flights
