SELECT DISTINCT l.flight_id, l.ticket_no,
       dense_rank() OVER (PARTITION BY l.flight_id ORDER BY l.ticket_no) AS line_no,
       date_trunc('month', scheduled_departure)::DATE AS month, passenger_id, fare_conditions,
       p.ticket_no IS NOT NULL AS boarded, seat_no
FROM ticket_flights l
JOIN flights f ON f.flight_id = l.flight_id
LEFT JOIN tickets t ON t.ticket_no = l.ticket_no
LEFT JOIN boarding_passes p ON p.ticket_no = l.ticket_no AND p.flight_id = l.flight_id
