WITH RECURSIVE links AS (
    SELECT DISTINCT a.city AS origin, b.city AS destination
    FROM flights
    JOIN airports a ON a.airport_code = departure_airport
    JOIN airports b ON b.airport_code = arrival_airport
    WHERE status <> 'Cancelled' AND month(scheduled_departure) IN (12, 1, 2) AND a.city <> b.city
),
-- One row per origin and number of flights, with the cities first reached by it and all so far.
rings (origin, hops, ring, seen) AS (
    SELECT DISTINCT origin, 0, [origin], [origin] FROM links
    UNION ALL
    SELECT r.origin, hops + 1, list(DISTINCT destination), seen || list(DISTINCT destination)
    FROM rings r
    JOIN links l ON list_contains(ring, l.origin) AND NOT list_contains(seen, destination)
    GROUP BY r.origin, hops, seen
)
SELECT origin AS origin_city, unnest(ring) AS destination_city, hops AS flights
FROM rings
WHERE hops > 0
