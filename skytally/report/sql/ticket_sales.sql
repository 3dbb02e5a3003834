WITH legs AS (
    SELECT flight_id, fare_conditions,
           if(fare_conditions = 'Economy', amount, 0) AS economy,
           if(fare_conditions = 'Business', amount, 0) AS business
    FROM ticket_flights
    JOIN flights USING (flight_id)
    WHERE departure_airport IN (SELECT airport_code FROM airports WHERE city = 'Anapa')
      AND month(scheduled_departure) IN (12, 1, 2)
      AND status <> 'Cancelled'
)
SELECT flight_id,
       count(*) FILTER (fare_conditions = 'Economy') AS cnt_economy,
       avg(economy) AS avg_economy,
       sum(economy)::DECIMAL(20, 2) AS pay_economy,
       count(*) FILTER (fare_conditions = 'Business') AS cnt_business,
       avg(business) AS avg_business,
       sum(business)::DECIMAL(20, 2) AS pay_business
FROM legs
GROUP BY ALL
