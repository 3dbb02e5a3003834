WITH placed AS (
    SELECT f.*, a.city AS origin, b.city AS destination
    FROM flights f
    LEFT JOIN airports a ON a.airport_code = f.departure_airport
    LEFT JOIN airports b ON b.airport_code = f.arrival_airport
),
sales AS (
    SELECT flight_id, count(*) AS legs, sum(amount) AS takings
    FROM (SELECT DISTINCT * FROM ticket_flights)
    GROUP BY ALL
)
SELECT f.flight_id, coalesce(legs, 0) AS passengers,
       coalesce(takings, 0)::DECIMAL(20, 2) AS revenue,
       later.flight_id AS next_flight_id,
       date_sub('minute', f.scheduled_departure, later.scheduled_departure) AS wait_minutes
FROM placed f
LEFT JOIN sales ON sales.flight_id = f.flight_id
LEFT JOIN (FROM placed WHERE status <> 'Cancelled') later
  ON later.origin = f.origin
 AND later.destination = f.destination
 AND later.scheduled_departure >= f.scheduled_departure
WHERE f.status = 'Cancelled'
QUALIFY rank() OVER (
    PARTITION BY f.flight_id ORDER BY later.scheduled_departure, later.flight_id
) = 1
