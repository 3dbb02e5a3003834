WITH departures AS (
    SELECT departure_airport, scheduled_departure::DATE AS day, status FROM flights
),
calendar AS (
    SELECT departure_airport,
           unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM departures
    WHERE departure_airport IS NOT NULL
    GROUP BY departure_airport
)
SELECT c.departure_airport, c.day,
       count(*) FILTER (d.day = c.day) AS flights,
       count(*) FILTER (d.day = c.day AND status = 'Cancelled') AS cancelled,
       count(d.day) AS flights_7d,
       count(*) FILTER (status = 'Cancelled') AS cancelled_7d,
       cancelled_7d / nullif(flights_7d, 0) AS cancel_rate_7d
FROM calendar c
LEFT JOIN departures d
  ON d.departure_airport = c.departure_airport AND d.day BETWEEN c.day - 6 AND c.day
GROUP BY c.departure_airport, c.day
