SELECT count(*) AS cnt
FROM flights
WHERE status = 'Arrived'
  AND actual_arrival >= TIMESTAMP '2017-04-01'
  AND actual_arrival <= TIMESTAMP '2017-09-01'
