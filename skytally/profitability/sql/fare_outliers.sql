SELECT ticket_no, flight_id, amount,
       quantile_disc(amount, 0.5) OVER alike AS median_fare, count(*) OVER alike AS group_legs
FROM (SELECT DISTINCT * FROM ticket_flights)
JOIN flights USING (flight_id)
WHERE amount > 0
WINDOW alike AS (PARTITION BY departure_airport, arrival_airport, fare_conditions)
QUALIFY amount > 3 * median_fare OR 3 * amount < median_fare
