WITH RECURSIVE people AS (
    SELECT DISTINCT passenger_id, book_ref FROM tickets WHERE passenger_id <> '0000 000000'
),
companions AS (
    SELECT DISTINCT a.passenger_id, b.passenger_id AS companion
    FROM people a
    JOIN people b USING (book_ref)
),
-- Everyone takes over the smallest number that a companion knows of, until nothing changes.
labels (passenger_id, group_id) USING KEY (passenger_id) AS (
    SELECT DISTINCT passenger_id, passenger_id FROM people
    UNION ALL
    SELECT c.companion, min(changed.group_id)
    FROM labels changed
    JOIN companions c ON c.passenger_id = changed.passenger_id
    JOIN recurring.labels known ON known.passenger_id = c.companion
    WHERE changed.group_id < known.group_id
    GROUP BY c.companion
)
SELECT passenger_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
