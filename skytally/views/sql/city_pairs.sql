SELECT flight_id, origin.city AS departure_city, destination.city AS arrival_city
FROM flights
JOIN airports origin ON origin.airport_code = departure_airport
JOIN airports destination ON destination.airport_code = arrival_airport
