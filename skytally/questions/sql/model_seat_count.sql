SELECT count(*) AS cnt
FROM seats
WHERE aircraft_code IN (SELECT aircraft_code FROM aircrafts WHERE model = 'Boeing 777-300')
