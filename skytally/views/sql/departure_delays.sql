SELECT flight_id, date_sub('second', scheduled_departure, actual_departure) AS delay_seconds
FROM flights
