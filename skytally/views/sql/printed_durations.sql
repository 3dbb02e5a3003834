SELECT flight_id,
       hour(scheduled_arrival - scheduled_departure)::INT AS hour_part,
       minute(scheduled_arrival - scheduled_departure)::INT AS minute_part
FROM flights
