WITH cells AS (
    SELECT 'airports' AS table_name, to_json(airports) AS fields FROM airports
    UNION ALL SELECT 'aircrafts', to_json(aircrafts) FROM aircrafts
    UNION ALL SELECT 'seats', to_json(seats) FROM seats
    UNION ALL SELECT 'flights', to_json(flights) FROM flights
    UNION ALL SELECT 'bookings', to_json(bookings) FROM bookings
    UNION ALL SELECT 'tickets', to_json(tickets) FROM tickets
    UNION ALL SELECT 'ticket_flights', to_json(ticket_flights) FROM ticket_flights
    UNION ALL SELECT 'boarding_passes', to_json(boarding_passes) FROM boarding_passes
),
declared AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN (
        'airports', 'aircrafts', 'seats', 'flights',
        'bookings', 'tickets', 'ticket_flights', 'boarding_passes'
    )
)
SELECT table_name, column_name, count(fields) AS n_rows,
       count(fields) - count(fields ->> column_name) AS n_nulls,
       (max(length(fields ->> column_name)) FILTER (is_text))::INT AS max_length
FROM declared
LEFT JOIN cells USING (table_name)
GROUP BY ALL
