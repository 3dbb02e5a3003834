WITH delays AS (
    SELECT departure_airport, arrival_airport, status,
           CASE WHEN status = 'Arrived'
                THEN date_sub('second', scheduled_arrival, actual_arrival) END AS delay
    FROM flights
)
SELECT departure_airport, arrival_airport, count(*) AS flights,
       count(*) FILTER (status = 'Cancelled') AS cancelled,
       count(delay) AS timed,
       count(*) FILTER (delay > 900) AS late,
       avg(delay) AS mean_delay,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay NULLS LAST)[(9 * count(delay) + 9) // 10] AS p90_delay
FROM delays
GROUP BY ALL
