SELECT DISTINCT aircraft_code
FROM flights
WHERE departure_airport IN (SELECT airport_code FROM airports WHERE city = 'Anapa')
  AND month(scheduled_departure) IN (12, 1, 2)
  AND status <> 'Cancelled'
