SELECT floor(avg(date_sub('minute', actual_departure, actual_arrival) % 1440))::BIGINT AS avg_flight
FROM flights
WHERE status = 'Arrived'
