WITH updates AS (FROM flight_updates WHERE NOT is_deleted),
take_offs AS (
    SELECT flight_id, min(updated_at) AS departed_at, departed_at + INTERVAL 24 HOUR AS deadline
    FROM updates
    WHERE status = 'Departed'
    GROUP BY flight_id
)
SELECT t.flight_id, departed_at, min(u.updated_at) AS arrived_at,
       CASE WHEN arrived_at IS NOT NULL THEN 'completed'
            WHEN (SELECT max(updated_at) FROM updates) > deadline THEN 'overdue'
            ELSE 'airborne' END AS state
FROM take_offs t
LEFT JOIN updates u
  ON u.flight_id = t.flight_id
 AND u.status = 'Arrived'
 AND u.updated_at BETWEEN departed_at AND deadline
GROUP BY t.flight_id, departed_at, deadline
