SELECT flight_id, departure_airport || ' - ' || arrival_airport AS route,
       date_sub('second', scheduled_departure, scheduled_arrival) AS scheduled_seconds,
       date_sub('second', actual_departure, actual_arrival) AS actual_seconds,
       date_sub('second', scheduled_arrival, actual_arrival) AS delay_seconds,
       (actual_seconds // 3600 % 24)::INT AS hour_part,
       (actual_seconds // 60 % 60)::INT AS minute_part,
       hour_part * 60 + minute_part AS flight_time
FROM flights
