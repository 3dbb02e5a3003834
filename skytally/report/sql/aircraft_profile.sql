WITH in_use AS (
    SELECT aircraft_code
    FROM flights
    WHERE departure_airport IN (SELECT airport_code FROM airports WHERE city = 'Anapa')
      AND month(scheduled_departure) IN (12, 1, 2)
      AND status <> 'Cancelled'
),
-- Litres per km and tank litres of the two types with fuel figures.
fuel (aircraft_code, burn, tank) AS (
    VALUES ('SU9', 1864 / 830 * 1.25, 15805), ('733', 2600 / 807, 20102)
)
SELECT aircraft_code, model, "range",
       31.2::DOUBLE AS cost_r_l,
       coalesce(burn, 0) AS fuel_l_km,
       coalesce(tank, 0) AS fuel_tank_l,
       count(*) FILTER (fare_conditions = 'Economy') AS seats_economy,
       count(*) FILTER (fare_conditions = 'Business') AS seats_business
FROM aircrafts
JOIN seats USING (aircraft_code)
LEFT JOIN fuel USING (aircraft_code)
WHERE aircraft_code IN (FROM in_use)
GROUP BY ALL
