SELECT flight_id, departure_airport AS origin, arrival_airport AS destination,
       scheduled_departure AS departs_at, scheduled_arrival AS arrives_at,
       date_sub('minute', scheduled_departure, scheduled_arrival) AS scheduled_minutes
FROM flights
