SELECT flight_id, departure_airport, 31.2::DOUBLE AS cost_r_l FROM flights
