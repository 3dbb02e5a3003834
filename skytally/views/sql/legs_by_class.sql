SELECT flight_id,
       count(*) FILTER (fare_conditions = 'Economy') AS economy,
       count(*) FILTER (fare_conditions = 'Comfort') AS comfort,
       count(*) FILTER (fare_conditions = 'Business') AS business
FROM ticket_flights
GROUP BY ALL
