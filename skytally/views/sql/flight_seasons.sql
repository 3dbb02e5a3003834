SELECT flight_id, month(scheduled_departure)::INT AS month,
       month(scheduled_departure) IN (12, 1, 2) AS winter
FROM flights
