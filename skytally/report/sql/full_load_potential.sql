WITH cabins AS (
    SELECT aircraft_code,
           count(*) FILTER (fare_conditions = 'Economy') AS seats_economy,
           count(*) FILTER (fare_conditions = 'Business') AS seats_business
    FROM seats
    SEMI JOIN aircrafts USING (aircraft_code)
    GROUP BY ALL
)
SELECT flight_id,
       count(*) FILTER (fare_conditions = 'Economy') AS cnt_economy,
       seats_economy,
       sum(if(fare_conditions = 'Economy', amount, 0))::DECIMAL(20, 2) AS pay_economy,
       pay_economy::DOUBLE / nullif(cnt_economy, 0) * seats_economy AS plan_economy,
       count(*) FILTER (fare_conditions = 'Business') AS cnt_business,
       seats_business,
       sum(if(fare_conditions = 'Business', amount, 0))::DECIMAL(20, 2) AS pay_business,
       pay_business::DOUBLE / nullif(cnt_business, 0) * seats_business AS plan_business
FROM flights
JOIN cabins USING (aircraft_code)
JOIN ticket_flights USING (flight_id)
WHERE departure_airport IN (SELECT airport_code FROM airports WHERE city = 'Anapa')
  AND month(scheduled_departure) IN (12, 1, 2)
  AND status <> 'Cancelled'
GROUP BY flight_id, seats_economy, seats_business
