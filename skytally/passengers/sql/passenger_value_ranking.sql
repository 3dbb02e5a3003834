WITH flown AS (
    SELECT *, count(arrival_airport) OVER (PARTITION BY passenger_id, arrival_airport) AS visits
    FROM (SELECT DISTINCT * FROM ticket_flights)
    JOIN flights USING (flight_id)
    JOIN tickets USING (ticket_no)
    WHERE status = 'Arrived' AND passenger_id <> '0000 000000'
),
profiles AS (
    SELECT passenger_id, count(*) AS legs, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS spend,
           max(scheduled_departure) AS last_departure,
           first(arrival_airport ORDER BY visits DESC, arrival_airport) AS top_destination
    FROM flown
    GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY spend DESC) AS spend_rank,
       (sum(spend) OVER (ORDER BY spend DESC))::DOUBLE / nullif(sum(spend) OVER (), 0)
           AS cumulative_share
FROM profiles
