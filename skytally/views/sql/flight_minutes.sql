SELECT flight_id,
       (date_sub('minute', scheduled_departure, scheduled_arrival) % 1440)::INT
           AS scheduled_minutes,
       (date_sub('minute', actual_departure, actual_arrival) % 1440)::INT AS actual_minutes
FROM flights
