SELECT flight_id, ticket_no, passenger_id, city AS departure_city, scheduled_departure, model,
       amount
FROM ticket_flights
JOIN tickets USING (ticket_no)
JOIN flights USING (flight_id)
JOIN aircrafts USING (aircraft_code)
JOIN airports ON airport_code = departure_airport
