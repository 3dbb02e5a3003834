WITH outcomes AS (
    SELECT amount,
           CASE WHEN row_number() OVER (PARTITION BY ticket_no, flight_id) > 1 THEN 'repeat'
                WHEN ticket_no NOT IN (SELECT ticket_no FROM tickets) THEN 'unknown_ticket'
                WHEN flight_id NOT IN (SELECT flight_id FROM flights) THEN 'unknown_flight'
                WHEN coalesce(fare_conditions, '') NOT IN ('Economy', 'Comfort', 'Business')
                    THEN 'bad_class'
                WHEN amount IS NULL OR amount < 0 THEN 'bad_amount'
                ELSE 'kept' END AS outcome
    FROM ticket_flights
)
SELECT outcome, count(*) AS n_rows, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS amount
FROM outcomes
GROUP BY ALL
