WITH spans AS (
    SELECT actual_departure AS up, actual_arrival AS down
    FROM flights
    WHERE actual_arrival > actual_departure
),
instants AS (
    SELECT up AS instant FROM spans
    UNION
    SELECT unnest(generate_series(up::DATE, down::DATE, INTERVAL 1 DAY)) FROM spans
)
SELECT instant::DATE AS day, count(*) AS peak, instant AS peak_at
FROM instants
JOIN spans ON up <= instant AND instant < down
GROUP BY instant
QUALIFY rank() OVER (PARTITION BY day ORDER BY peak DESC, instant) = 1
