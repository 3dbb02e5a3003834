SELECT flight_id, departure_airport, arrival_airport,
       date_sub('second', actual_departure, actual_arrival) AS actual_seconds
FROM flights
ORDER BY date_sub('microsecond', actual_departure, actual_arrival) DESC NULLS FIRST, flight_id
LIMIT 10
