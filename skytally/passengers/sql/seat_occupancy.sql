WITH flown AS (SELECT flight_id, aircraft_code FROM flights WHERE status = 'Arrived'),
counted AS (
    SELECT s.*,
           (SELECT count(*) FROM flown f WHERE f.aircraft_code = s.aircraft_code) AS flights,
           (
               SELECT count(DISTINCT flight_id)
               FROM flown f
               JOIN boarding_passes p USING (flight_id)
               WHERE f.aircraft_code = s.aircraft_code AND p.seat_no = s.seat_no
           ) AS occupied
    FROM seats s
)
SELECT *, occupied / nullif(flights, 0) AS occupancy FROM counted
