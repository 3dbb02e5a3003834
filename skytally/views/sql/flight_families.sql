SELECT flight_id,
       coalesce(regexp_extract_all(model, 'Boeing|Sukhoi Superjet|Airbus')[-1], model) AS family
FROM flights
JOIN aircrafts USING (aircraft_code)
