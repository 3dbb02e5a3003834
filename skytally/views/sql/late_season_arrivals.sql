SELECT *
FROM flights
WHERE status = 'Arrived'
  AND month(scheduled_departure) IN (12, 1, 2)
  AND actual_arrival > scheduled_arrival + INTERVAL 15 MINUTE
