SELECT flight_id, date_sub('second', scheduled_arrival, actual_arrival) // 3600 AS full_hours
FROM flights
