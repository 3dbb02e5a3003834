SELECT received_at::DATE AS day, count(DISTINCT update_id) AS messages,
       count(*) - messages AS repeats,
       count(DISTINCT update_id) FILTER (received_at > updated_at + INTERVAL 1 HOUR) AS stale,
       max(date_sub('second', updated_at, received_at)) AS max_lag_seconds
FROM flight_updates
GROUP BY day
