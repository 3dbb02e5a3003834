SELECT DISTINCT p.ticket_no, p.flight_id, p.seat_no,
       s.fare_conditions AS seat_class, l.fare_conditions AS paid_class,
       CASE WHEN p.seat_no IS NULL THEN 'no_seat'
            WHEN s.seat_no IS NULL THEN 'not_on_aircraft'
            WHEN count(DISTINCT p.ticket_no) OVER (PARTITION BY p.flight_id, p.seat_no) > 1
                THEN 'shared'
            WHEN l.ticket_no IS NULL THEN 'no_leg'
            WHEN s.fare_conditions <> l.fare_conditions THEN 'other_class' END AS problem
FROM boarding_passes p
JOIN flights f ON f.flight_id = p.flight_id
LEFT JOIN seats s ON s.aircraft_code = f.aircraft_code AND s.seat_no = p.seat_no
LEFT JOIN ticket_flights l ON l.flight_id = p.flight_id AND l.ticket_no = p.ticket_no
QUALIFY problem IS NOT NULL
