SELECT count(*) AS flights, count(actual_departure) AS take_offs, count(actual_arrival) AS landings
FROM flights
