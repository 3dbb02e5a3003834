WITH trips AS (
    SELECT *,
           row_number() OVER (PARTITION BY ticket_no ORDER BY scheduled_departure, flight_id) AS n
    FROM (SELECT DISTINCT ticket_no, flight_id FROM ticket_flights)
    JOIN flights USING (flight_id)
),
changes AS (
    SELECT a.arrival_airport AS airport, date_trunc('month', a.scheduled_arrival)::DATE AS month,
           ('Cancelled' IN (a.status, b.status)) IS TRUE AS called_off,
           b.actual_departure < a.actual_arrival + INTERVAL 30 MINUTE AS too_tight
    FROM trips a
    JOIN trips b ON b.ticket_no = a.ticket_no AND b.n = a.n + 1
    WHERE b.departure_airport = a.arrival_airport
      AND epoch(b.scheduled_departure - a.scheduled_arrival) BETWEEN 0 AND 86400
)
SELECT airport, month, count(*) AS connections, count(*) FILTER (called_off) AS cancelled,
       count(*) FILTER (too_tight AND NOT called_off) AS missed
FROM changes
GROUP BY ALL
