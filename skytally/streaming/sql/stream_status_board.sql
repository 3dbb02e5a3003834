WITH newest AS (
    SELECT DISTINCT ON (flight_id) * FROM flight_updates ORDER BY updated_at DESC, update_id DESC
)
SELECT departure_airport, status, count(*) AS flights, min(scheduled_departure) AS first_departure
FROM (
    FROM flights ANTI JOIN newest USING (flight_id)
    UNION ALL BY NAME
    FROM newest WHERE NOT is_deleted
)
GROUP BY ALL
