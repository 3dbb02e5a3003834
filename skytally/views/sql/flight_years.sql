SELECT flight_id, year(actual_departure)::INT AS departure_year,
       year(actual_arrival)::INT AS arrival_year
FROM flights
