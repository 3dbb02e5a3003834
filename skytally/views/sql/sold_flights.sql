SELECT flight_id, departure_airport, arrival_airport, status,
       count(*) AS sold, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
FROM flights
JOIN ticket_flights USING (flight_id)
GROUP BY ALL
