SELECT flight_id
FROM flights
WHERE status = 'Arrived'
ORDER BY date_sub('microsecond', scheduled_arrival, actual_arrival) DESC NULLS FIRST, flight_id
LIMIT 1
