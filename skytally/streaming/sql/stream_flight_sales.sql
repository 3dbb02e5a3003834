SELECT flight_id, count(*) AS legs,
       count(*) FILTER (fare_conditions = 'Economy') AS cnt_economy,
       coalesce(sum(amount) FILTER (fare_conditions = 'Economy'), 0)::DECIMAL(20, 2) AS pay_economy,
       count(*) FILTER (fare_conditions = 'Business') AS cnt_business,
       coalesce(sum(amount) FILTER (fare_conditions = 'Business'), 0)::DECIMAL(20, 2)
           AS pay_business
FROM (SELECT DISTINCT * FROM ticket_flights)
GROUP BY ALL
