SELECT count(*) AS cnt
FROM flights
WHERE departure_airport IN (SELECT airport_code FROM airports WHERE city = 'Anapa')
  AND status = 'Cancelled'
