SELECT departure_airport || ' - ' || arrival_airport AS route
FROM flights
ORDER BY date_sub('microsecond', scheduled_departure, scheduled_arrival) DESC, flight_id
LIMIT 1
