WITH newest AS (
    SELECT DISTINCT ON (flight_id) * FROM flight_updates ORDER BY updated_at DESC, update_id DESC
),
sides AS (
    SELECT 'before' AS side, * FROM flights
    UNION ALL
    SELECT 'after', * FROM flights ANTI JOIN newest USING (flight_id)
    UNION ALL
    SELECT 'after', * EXCLUDE (update_id, updated_at, received_at, is_deleted)
    FROM newest
    WHERE NOT is_deleted
)
SELECT departure_airport, arrival_airport, date_trunc('month', scheduled_departure)::DATE AS month,
       count(DISTINCT flight_id) FILTER (side = 'before') AS flights_before,
       count(DISTINCT flight_id) FILTER (side = 'after') AS flights_after,
       coalesce(sum(amount) FILTER (side = 'before'), 0)::DECIMAL(20, 2) AS revenue_before,
       coalesce(sum(amount) FILTER (side = 'after'), 0)::DECIMAL(20, 2) AS revenue_after
FROM sides
LEFT JOIN ticket_flights USING (flight_id)
WHERE status <> 'Cancelled'
GROUP BY ALL
HAVING flights_before <> flights_after OR revenue_before <> revenue_after
