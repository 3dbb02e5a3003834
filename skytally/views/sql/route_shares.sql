SELECT departure_airport, arrival_airport, count(*) AS flights,
       count(*) / sum(count(*)) OVER (PARTITION BY departure_airport) AS share
FROM flights
WHERE status <> 'Cancelled' AND departure_airport IS NOT NULL
GROUP BY departure_airport, arrival_airport
