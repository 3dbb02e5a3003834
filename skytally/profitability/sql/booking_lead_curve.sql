WITH legs AS (
    SELECT month(scheduled_departure) IN (12, 1, 2) AS winter, fare_conditions, amount,
           (scheduled_departure::DATE - book_date::DATE)::INT AS lead_days,
           cume_dist() OVER (PARTITION BY winter, fare_conditions ORDER BY lead_days DESC)
               AS booked_share
    FROM (SELECT DISTINCT * FROM ticket_flights)
    JOIN flights USING (flight_id)
    JOIN tickets USING (ticket_no)
    JOIN bookings USING (book_ref)
    WHERE status = 'Arrived' AND book_date IS NOT NULL
)
SELECT winter, fare_conditions, lead_days, count(*) AS legs, avg(amount) AS mean_fare, booked_share
FROM legs
GROUP BY ALL
