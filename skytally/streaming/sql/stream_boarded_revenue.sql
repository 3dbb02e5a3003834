SELECT flight_id, count(*) AS boarded, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
FROM (SELECT DISTINCT * FROM ticket_flights)
SEMI JOIN boarding_passes USING (ticket_no, flight_id)
GROUP BY ALL
