WITH trips AS (
    SELECT *, row_number() OVER trip AS n,
           departure_airport = lag(arrival_airport) OVER trip
               AND arrival_airport <> lag(departure_airport) OVER trip
               AND epoch(scheduled_departure - lag(scheduled_arrival) OVER trip) BETWEEN 0 AND 86400
               AS continues
    FROM (SELECT DISTINCT * FROM ticket_flights)
    JOIN flights USING (flight_id)
    WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL
    WINDOW trip AS (PARTITION BY ticket_no ORDER BY scheduled_departure, flight_id)
),
numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY ticket_no ORDER BY n) AS journey
    FROM trips
),
journeys AS (
    SELECT arg_min(departure_airport, n) AS origin, arg_max(arrival_airport, n) AS destination,
           count(*) AS hops, sum(amount) AS fare
    FROM numbered
    GROUP BY ticket_no, journey
)
SELECT origin, destination, count(*) AS journeys, count(*) FILTER (hops > 1) AS connecting,
       sum(hops)::BIGINT AS legs, coalesce(sum(fare), 0)::DECIMAL(20, 2) AS revenue
FROM journeys
GROUP BY ALL
