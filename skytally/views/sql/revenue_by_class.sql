SELECT flight_id,
       sum(if(fare_conditions = 'Economy', amount, 0))::DECIMAL(20, 2) AS economy,
       sum(if(fare_conditions = 'Comfort', amount, 0))::DECIMAL(20, 2) AS comfort,
       sum(if(fare_conditions = 'Business', amount, 0))::DECIMAL(20, 2) AS business
FROM ticket_flights
GROUP BY ALL
