SELECT avg(epoch(actual_departure - scheduled_departure) / 60) AS departure_minutes,
       avg(epoch(actual_arrival - scheduled_arrival) / 60) AS arrival_minutes
FROM flights
