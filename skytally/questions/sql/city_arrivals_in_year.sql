SELECT count(*) AS cnt
FROM flights
WHERE arrival_airport IN (SELECT airport_code FROM airports WHERE city = 'Anapa')
  AND year(actual_arrival) = 2017
