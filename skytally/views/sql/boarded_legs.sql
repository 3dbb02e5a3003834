SELECT DISTINCT flight_id, ticket_no, fare_conditions, amount, seat_no
FROM ticket_flights
JOIN boarding_passes USING (flight_id, ticket_no)
