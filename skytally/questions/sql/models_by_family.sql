SELECT regexp_extract_all(model, 'Boeing|Sukhoi Superjet|Airbus')[-1] AS aircraft_model,
       count(*) AS cnt
FROM aircrafts
WHERE aircraft_model IS NOT NULL
GROUP BY ALL
