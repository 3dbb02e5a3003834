SELECT seat_no
FROM boarding_passes
JOIN ticket_flights USING (ticket_no, flight_id)
WHERE ticket_no IN (SELECT ticket_no FROM tickets WHERE passenger_id = 'F000 000001')
