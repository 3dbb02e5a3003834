WITH states AS (
    SELECT DISTINCT flight_id, updated_at, update_id, if(is_deleted, 'Deleted', status) AS state
    FROM flight_updates
),
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY flight_id ORDER BY updated_at, update_id) AS n,
           n - row_number() OVER (PARTITION BY flight_id, state ORDER BY updated_at, update_id)
               AS run
    FROM states
)
SELECT flight_id, (row_number() OVER periods)::INT AS version, state,
       min(updated_at) AS valid_from, lead(min(updated_at)) OVER periods AS valid_to,
       count(*) AS n_updates
FROM numbered
GROUP BY flight_id, state, run
WINDOW periods AS (PARTITION BY flight_id ORDER BY min(n))
