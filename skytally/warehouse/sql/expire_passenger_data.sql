WITH departures AS (
    SELECT ticket_no, max(scheduled_departure) AS departure
    FROM ticket_flights
    JOIN flights USING (flight_id)
    GROUP BY ticket_no
),
people AS (
    SELECT tickets.*, nullif(passenger_id, '0000 000000') AS document,
           max(greatest(book_date, departure)) OVER person AS last_activity,
           min(ticket_no) OVER person AS first_ticket
    FROM tickets
    LEFT JOIN bookings USING (book_ref)
    LEFT JOIN departures USING (ticket_no)
    WINDOW person AS (PARTITION BY passenger_id, if(passenger_id <> '0000 000000', NULL, ticket_no))
)
SELECT ticket_no, book_ref,
       if(last_activity < '2017-07-01' AND document IS NOT NULL, 'X-' || first_ticket, passenger_id)
           AS passenger_id,
       issued_on,
       if(last_activity < '2017-07-01', NULL, remarks) AS remarks,
       last_activity,
       coalesce(last_activity < '2017-07-01', false) AS expired
FROM people
