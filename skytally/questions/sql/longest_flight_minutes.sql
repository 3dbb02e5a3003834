SELECT (date_sub('minute', scheduled_departure, scheduled_arrival) % 1440)::INT AS longest_flight
FROM flights
WHERE status = 'Arrived'
ORDER BY date_sub('microsecond', actual_departure, actual_arrival) DESC NULLS FIRST, flight_id
LIMIT 1
