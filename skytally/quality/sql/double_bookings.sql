WITH legs AS (
    SELECT DISTINCT passenger_id, flight_id, ticket_no, scheduled_departure, scheduled_arrival
    FROM ticket_flights
    JOIN tickets USING (ticket_no)
    JOIN flights USING (flight_id)
    WHERE passenger_id <> '0000 000000' AND status <> 'Cancelled'
      AND scheduled_departure < scheduled_arrival
),
clashes AS (
    SELECT passenger_id, a.flight_id, a.ticket_no, b.flight_id AS other,
           b.scheduled_departure AS leaves, b.scheduled_arrival AS lands,
           (b.scheduled_departure, b.flight_id) < (a.scheduled_departure, a.flight_id) AS is_earlier
    FROM legs a
    JOIN legs b USING (passenger_id)
    WHERE a.flight_id <> b.flight_id
      AND a.scheduled_departure < b.scheduled_arrival
      AND b.scheduled_departure < a.scheduled_arrival
)
SELECT passenger_id, flight_id, ticket_no,
       coalesce(
           arg_max(other, (lands, other)) FILTER (is_earlier), arg_min(other, (leaves, other))
       ) AS other_flight_id
FROM clashes
GROUP BY ALL
