SELECT departure_airport, arrival_airport, aircraft_code, count(*) AS flights
FROM flights
GROUP BY ALL
