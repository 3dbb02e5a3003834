WITH flown AS (
    SELECT DISTINCT l.*, departure_airport, arrival_airport, p.ticket_no IS NULL AS no_show
    FROM ticket_flights l
    JOIN flights f ON f.flight_id = l.flight_id
    LEFT JOIN boarding_passes p ON p.ticket_no = l.ticket_no AND p.flight_id = l.flight_id
    WHERE status = 'Arrived'
)
SELECT departure_airport, arrival_airport, fare_conditions, count(*) AS legs,
       count(*) FILTER (no_show) AS no_shows, avg(no_show::INT) AS no_show_rate,
       coalesce(sum(amount) FILTER (no_show), 0)::DECIMAL(20, 2) AS no_show_amount
FROM flown
GROUP BY ALL
