WITH latest AS (
    FROM flight_updates
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY updated_at DESC, update_id DESC) = 1
),
changes AS (
    SELECT flight_id, update_id, u.scheduled_departure,
           CASE WHEN is_deleted THEN 'withdrawn'
                WHEN u.status = 'Cancelled' THEN 'cancelled'
                WHEN u.departure_airport IS DISTINCT FROM f.departure_airport
                  OR u.arrival_airport IS DISTINCT FROM f.arrival_airport THEN 'rerouted'
                WHEN u.scheduled_departure <> f.scheduled_departure
                  OR u.scheduled_arrival <> f.scheduled_arrival THEN 'retimed'
           END AS reason
    FROM flights f
    JOIN latest u USING (flight_id)
    WHERE f.status IN ('Scheduled', 'On Time', 'Delayed')
)
SELECT flight_id, ticket_no, book_ref, passenger_id, reason, update_id,
       if(reason IN ('rerouted', 'retimed'), scheduled_departure, NULL) AS new_departure
FROM (SELECT DISTINCT flight_id, ticket_no FROM ticket_flights)
JOIN changes USING (flight_id)
LEFT JOIN tickets USING (ticket_no)
WHERE reason IS NOT NULL
