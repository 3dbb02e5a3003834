SELECT flight_id,
       avg(if(fare_conditions = 'Economy', amount, 0)) AS economy,
       avg(if(fare_conditions = 'Comfort', amount, 0)) AS comfort,
       avg(if(fare_conditions = 'Business', amount, 0)) AS business
FROM ticket_flights
GROUP BY ALL
