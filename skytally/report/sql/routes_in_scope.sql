SELECT DISTINCT departure_airport, arrival_airport
FROM flights
WHERE departure_airport IN (SELECT airport_code FROM airports WHERE city = 'Anapa')
  AND arrival_airport IN (SELECT airport_code FROM airports)
  AND month(scheduled_departure) IN (12, 1, 2)
  AND status <> 'Cancelled'
