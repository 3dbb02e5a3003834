-- Walks each route's queue one flight at a time.
WITH RECURSIVE legs AS (SELECT DISTINCT flight_id, ticket_no FROM ticket_flights),
timetable AS (
    SELECT flight_id, departure_airport, arrival_airport, scheduled_departure,
           status = 'Cancelled' AS cancelled,
           (SELECT count(*) FROM legs l WHERE l.flight_id = f.flight_id) AS sold,
           (SELECT count(*) FROM seats s WHERE s.aircraft_code = f.aircraft_code) AS size,
           row_number() OVER (
               PARTITION BY departure_airport, arrival_airport
               ORDER BY scheduled_departure, flight_id
           ) AS n
    FROM flights f
    WHERE status IS NOT NULL AND departure_airport IS NOT NULL AND arrival_airport IS NOT NULL
),
walk (departure_airport, arrival_airport, n, queued, served_before, served) AS (
    SELECT DISTINCT departure_airport, arrival_airport, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT
    FROM timetable
    UNION ALL
    SELECT t.departure_airport, t.arrival_airport, t.n, queued + if(cancelled, sold, 0), served,
           if(cancelled, served, least(queued, served + greatest(size - sold, 0)))
    FROM walk w
    JOIN timetable t
      ON t.departure_airport = w.departure_airport
     AND t.arrival_airport = w.arrival_airport
     AND t.n = w.n + 1
),
takers AS (
    FROM walk
    JOIN timetable USING (departure_airport, arrival_airport, n)
    WHERE served > served_before
),
waiting AS (
    SELECT *,
           row_number() OVER (PARTITION BY departure_airport, arrival_airport ORDER BY n, ticket_no)
               AS place
    FROM timetable
    JOIN legs USING (flight_id)
    WHERE cancelled
)
SELECT w.flight_id, w.ticket_no, t.flight_id AS new_flight_id,
       date_sub('minute', w.scheduled_departure, t.scheduled_departure) AS wait_minutes
FROM waiting w
LEFT JOIN takers t
  ON t.departure_airport = w.departure_airport
 AND t.arrival_airport = w.arrival_airport
 AND w.place BETWEEN t.served_before + 1 AND t.served
