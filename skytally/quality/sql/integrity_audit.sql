WITH links AS (
    SELECT 'flights.departure_airport' AS link, departure_airport AS key,
           key IN (SELECT airport_code FROM airports) AS found
    FROM flights
    UNION ALL
    SELECT 'flights.arrival_airport', arrival_airport,
           arrival_airport IN (SELECT airport_code FROM airports)
    FROM flights
    UNION ALL
    SELECT 'flights.aircraft_code', aircraft_code,
           aircraft_code IN (SELECT aircraft_code FROM aircrafts)
    FROM flights
    UNION ALL
    SELECT 'seats.aircraft_code', aircraft_code,
           aircraft_code IN (SELECT aircraft_code FROM aircrafts)
    FROM seats
    UNION ALL
    SELECT 'tickets.book_ref', book_ref, book_ref IN (SELECT book_ref FROM bookings)
    FROM tickets
    UNION ALL
    SELECT 'ticket_flights.ticket_no', ticket_no, ticket_no IN (SELECT ticket_no FROM tickets)
    FROM ticket_flights
    UNION ALL
    SELECT 'ticket_flights.flight_id', flight_id::TEXT, flight_id IN (SELECT flight_id FROM flights)
    FROM ticket_flights
    UNION ALL
    SELECT 'boarding_passes.leg', flight_id || ' ' || ticket_no,
           EXISTS (
               FROM ticket_flights l WHERE l.flight_id = p.flight_id AND l.ticket_no = p.ticket_no
           )
    FROM boarding_passes p
),
names (link) AS (
    VALUES ('flights.departure_airport'), ('flights.arrival_airport'), ('flights.aircraft_code'),
           ('seats.aircraft_code'), ('tickets.book_ref'), ('ticket_flights.ticket_no'),
           ('ticket_flights.flight_id'), ('boarding_passes.leg')
)
SELECT names.link,
       count(links.link) AS n_rows,
       count(links.link) - count(key) AS n_nulls,
       count(key) FILTER (NOT found) AS n_orphans,
       count(DISTINCT key) FILTER (NOT found) AS n_missing_keys
FROM names
LEFT JOIN links ON links.link = names.link
GROUP BY ALL
