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
),
-- Litres per km and tank litres of the two types with fuel figures.
fuel (aircraft_code, burn, tank) AS (
    VALUES ('SU9', 1864 / 830 * 1.25, 15805), ('733', 2600 / 807, 20102)
)
SELECT flight_id,
       (date_sub('minute', actual_departure, actual_arrival) % 1440)::INT AS flight_time,
       route_length, departure_city, arrival_city, model, "range",
       coalesce(burn, 0) AS fuel_l_km,
       coalesce(tank, 0) AS fuel_tank_l,
       route_length * fuel_l_km * 31.2 AS fuel_r_plan,
       cnt_economy, seats_economy, pay_economy,
       pay_economy::DOUBLE / nullif(cnt_economy, 0) * seats_economy AS plan_economy,
       cnt_business, seats_business, pay_business,
       pay_business::DOUBLE / nullif(cnt_business, 0) * seats_business AS plan_business
FROM routed
JOIN aircrafts USING (aircraft_code)
JOIN cabins USING (aircraft_code)
JOIN sales USING (flight_id)
LEFT JOIN fuel USING (aircraft_code)
WHERE departure_city = 'Anapa'
  AND month(scheduled_departure) IN (12, 1, 2)
  AND status <> 'Cancelled'
ORDER BY actual_departure NULLS LAST, flight_id
