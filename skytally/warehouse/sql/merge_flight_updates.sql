SELECT *, 'kept' AS change
FROM flights
ANTI JOIN flight_updates USING (flight_id)
UNION ALL
SELECT * EXCLUDE (update_id, updated_at, received_at, is_deleted),
       if(flight_id IN (SELECT flight_id FROM flights), 'updated', 'inserted')
FROM (
    SELECT DISTINCT ON (flight_id) * FROM flight_updates ORDER BY updated_at DESC, update_id DESC
)
WHERE NOT is_deleted
