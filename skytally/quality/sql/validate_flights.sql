SELECT flight_id,
       concat_ws(
           ',',
           CASE WHEN coalesce(status, '') NOT IN
               ('Scheduled', 'On Time', 'Delayed', 'Departed', 'Arrived', 'Cancelled')
               THEN 'status' END,
           CASE WHEN (a.airport_code <> b.airport_code) IS NOT TRUE THEN 'airport' END,
           CASE WHEN c.aircraft_code IS NULL THEN 'aircraft' END,
           CASE WHEN scheduled_arrival <= scheduled_departure THEN 'schedule' END,
           CASE WHEN actual_arrival <= actual_departure THEN 'actual' END,
           CASE WHEN status IN ('Departed', 'Arrived') AND actual_departure IS NULL
                  OR status = 'Arrived' AND actual_arrival IS NULL THEN 'missing_time' END
       ) AS faults
FROM flights f
LEFT JOIN airports a ON a.airport_code = f.departure_airport
LEFT JOIN airports b ON b.airport_code = f.arrival_airport
LEFT JOIN aircrafts c ON c.aircraft_code = f.aircraft_code
WHERE faults <> ''
