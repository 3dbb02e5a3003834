WITH timetable AS (
    SELECT *
    FROM flights
    WHERE status <> 'Cancelled' AND departure_airport IS NOT NULL AND arrival_airport IS NOT NULL
)
SELECT f.flight_id, count(onward.flight_id) AS connections,
       count(DISTINCT onward.arrival_airport) AS destinations,
       first(onward.flight_id ORDER BY onward.scheduled_departure, onward.flight_id)
           AS next_flight_id
FROM timetable f
LEFT JOIN timetable onward
  ON onward.departure_airport = f.arrival_airport
 AND onward.arrival_airport <> f.departure_airport
 AND onward.flight_id <> f.flight_id
 AND onward.scheduled_departure BETWEEN f.scheduled_arrival + INTERVAL 45 MINUTE
                                    AND f.scheduled_arrival + INTERVAL 6 HOUR
GROUP BY f.flight_id
