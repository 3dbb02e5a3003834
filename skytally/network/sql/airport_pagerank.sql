WITH RECURSIVE links AS (
    SELECT departure_airport, arrival_airport, count(DISTINCT (ticket_no, flight_id)) AS weight
    FROM flights
    JOIN ticket_flights USING (flight_id)
    WHERE status = 'Arrived' AND departure_airport <> arrival_airport
    GROUP BY ALL
),
nodes AS (
    SELECT airport_code, sum(weight)::BIGINT AS passengers_out, count(*) OVER () AS n
    FROM (
        SELECT unnest([departure_airport, arrival_airport]) AS airport_code,
               unnest([weight, 0]) AS weight
        FROM links
    )
    GROUP BY airport_code
),
-- The chance of moving from one airport to another in one step.
moves AS (
    SELECT a.airport_code AS origin, b.airport_code AS destination,
           0.15 / a.n
               + 0.85 * if(a.passengers_out = 0, 1 / a.n, coalesce(weight, 0) / a.passengers_out)
               AS chance
    FROM nodes a
    JOIN nodes b ON b.n = a.n
    LEFT JOIN links ON departure_airport = a.airport_code AND arrival_airport = b.airport_code
),
steps (airport_code, score, step) AS (
    SELECT airport_code, 1 / n, 0 FROM nodes
    UNION ALL
    SELECT destination, sum(score * chance), step + 1
    FROM steps
    JOIN moves ON origin = airport_code
    WHERE step < 200
    GROUP BY destination, step
)
SELECT airport_code, passengers_out, score
FROM nodes
JOIN steps USING (airport_code)
WHERE step = 200
