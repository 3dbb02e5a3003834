SELECT flight_id, abs(date_sub('second', scheduled_arrival, actual_arrival)) AS deviation_seconds
FROM flights
