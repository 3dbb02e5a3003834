-- The maps hold litres per km and tank litres of the two types with fuel figures.
SELECT flight_id, aircraft_code,
       coalesce(MAP {'SU9': 1864 / 830 * 1.25, '733': 2600 / 807}[aircraft_code], 0) AS fuel_l_km,
       coalesce(MAP {'SU9': 15805, '733': 20102}[aircraft_code], 0) AS fuel_tank_l
FROM flights
