WITH flown AS (FROM flights WHERE status = 'Arrived'),
rates AS (
    SELECT departure_airport, arrival_airport, fare_conditions, count(*) AS legs,
           count(*) FILTER (p.ticket_no IS NULL) / count(*) AS no_show_rate
    FROM (SELECT DISTINCT * FROM ticket_flights) l
    JOIN flown f ON f.flight_id = l.flight_id
    LEFT JOIN (SELECT DISTINCT * FROM boarding_passes) p
      ON p.ticket_no = l.ticket_no AND p.flight_id = l.flight_id
    GROUP BY ALL
),
cabins AS (
    SELECT departure_airport, arrival_airport, aircraft_code, fare_conditions,
           count(DISTINCT seat_no) AS seats
    FROM flown
    JOIN seats USING (aircraft_code)
    WHERE fare_conditions IN ('Economy', 'Comfort', 'Business')
    GROUP BY ALL
),
-- z is the normal quantile for 95%.
assured AS (
    SELECT *, 1.6448536269514715::DOUBLE AS z,
           if(legs < 30 OR no_show_rate = 0, 0,
              (2 * legs * no_show_rate + z * z
                   - z * sqrt(z * z + 4 * legs * no_show_rate * (1 - no_show_rate)))
              / (2 * (legs + z * z))) AS assured_rate
    FROM rates
)
-- Tries every number of sales above the seats.
SELECT departure_airport, arrival_airport, aircraft_code, fare_conditions, seats, legs,
       no_show_rate, assured_rate,
       len([
           n
           FOR n IN range(seats + 1, (seats / (1 - assured_rate) + 1)::INT)
           IF n * (1 - assured_rate) + z * sqrt(n * assured_rate * (1 - assured_rate)) <= seats
       ]) AS extra_seats
FROM cabins
JOIN assured USING (departure_airport, arrival_airport, fare_conditions)
