WITH delayed AS (
    SELECT arrival_airport, date_trunc('month', scheduled_arrival)::DATE AS month, flight_id,
           date_sub('second', scheduled_arrival, actual_arrival) AS delay_seconds
    FROM flights
    WHERE status = 'Arrived' AND arrival_airport IS NOT NULL AND actual_arrival > scheduled_arrival
)
SELECT arrival_airport, month, (row_number() OVER worst_first)::INT AS position, flight_id,
       delay_seconds
FROM delayed
WINDOW worst_first AS (PARTITION BY arrival_airport, month ORDER BY delay_seconds DESC, flight_id)
QUALIFY position <= 3
