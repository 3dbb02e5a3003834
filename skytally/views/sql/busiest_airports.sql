SELECT departure_airport, count(*) AS flights
FROM flights
GROUP BY ALL
ORDER BY count(*) DESC, departure_airport NULLS LAST
