SELECT *
FROM flights
WHERE actual_arrival BETWEEN TIMESTAMP '2017-04-01' AND TIMESTAMP '2017-09-01'
