WITH reports AS (
    SELECT DISTINCT update_id, departure_airport,
           date_trunc('hour', updated_at) - to_hours(unnest([0, 1, 2])) AS period_start,
           date_sub('second', scheduled_departure, actual_departure) AS delay
    FROM flight_updates
    WHERE status = 'Departed'
      AND NOT is_deleted
      AND departure_airport IS NOT NULL
      AND actual_departure IS NOT NULL
      AND received_at <= updated_at + INTERVAL 24 HOUR
)
SELECT departure_airport, period_start, count(*) AS reports,
       count(*) FILTER (delay > 900) AS delayed, max(delay) AS max_delay
FROM reports
GROUP BY ALL
