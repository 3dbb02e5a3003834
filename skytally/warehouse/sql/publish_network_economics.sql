-- The map holds litres per km of the two types with fuel figures.
WITH places AS (
    SELECT airport_code, city,
           CASE WHEN isfinite(latitude) AND isfinite(longitude) THEN [
               cos(radians(latitude)) * cos(radians(longitude)),
               cos(radians(latitude)) * sin(radians(longitude)),
               sin(radians(latitude))
           ] END AS point
    FROM airports
),
routed AS (
    SELECT f.*, a.city AS departure_city, b.city AS arrival_city,
           2 * 6382.795 * atan2(
               list_distance(a.point, b.point), list_distance(a.point, [-x FOR x IN b.point])
           ) AS route_length
    FROM flights f
    JOIN places a ON a.airport_code = f.departure_airport
    JOIN places b ON b.airport_code = f.arrival_airport
),
cabins AS (
    SELECT aircraft_code,
           count(*) FILTER (fare_conditions = 'Economy') AS seats_economy,
           count(*) FILTER (fare_conditions = 'Business') AS seats_business
    FROM seats
    SEMI JOIN aircrafts USING (aircraft_code)
    GROUP BY ALL
),
sales AS (
    SELECT flight_id,
           count(*) FILTER (fare_conditions = 'Economy') AS cnt_economy,
           count(*) FILTER (fare_conditions = 'Business') AS cnt_business,
           sum(if(fare_conditions = 'Economy', amount, 0))::DECIMAL(20, 2) AS pay_economy,
           sum(if(fare_conditions = 'Business', amount, 0))::DECIMAL(20, 2) AS pay_business
    FROM ticket_flights
    GROUP BY ALL
)
SELECT flight_id, date_trunc('month', scheduled_departure)::DATE AS month,
       departure_city, arrival_city, route_length,
       route_length * 31.2
           * coalesce(MAP {'SU9': 1864 / 830 * 1.25, '733': 2600 / 807}[aircraft_code], 0)
           AS fuel_r_plan,
       cnt_economy, pay_economy,
       pay_economy::DOUBLE / nullif(cnt_economy, 0) * seats_economy AS plan_economy,
       cnt_business, pay_business,
       pay_business::DOUBLE / nullif(cnt_business, 0) * seats_business AS plan_business
FROM routed
JOIN cabins USING (aircraft_code)
JOIN sales USING (flight_id)
WHERE status <> 'Cancelled'
