WITH posted AS (
    SELECT departure_airport, amount, book_date, scheduled_departure,
           CASE WHEN status = 'Cancelled' THEN 'refunded'
                WHEN status IN ('Departed', 'Arrived') THEN if(has_pass, 'flown', 'forfeited')
           END AS settlement
    FROM (SELECT DISTINCT * FROM ticket_flights)
    JOIN flights USING (flight_id)
    JOIN tickets USING (ticket_no)
    JOIN bookings USING (book_ref)
    LEFT JOIN (SELECT DISTINCT ticket_no, flight_id, true AS has_pass FROM boarding_passes)
        USING (ticket_no, flight_id)
    WHERE amount IS NOT NULL AND book_date IS NOT NULL
),
journal AS (
    SELECT departure_airport, date_trunc('month', book_date) AS month, 'sold' AS kind,
           sum(amount) AS amount
    FROM posted
    GROUP BY ALL
    UNION ALL
    SELECT departure_airport, date_trunc('month', greatest(book_date, scheduled_departure)),
           settlement, -sum(amount)
    FROM posted
    WHERE settlement IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT departure_airport,
           unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM journal
    GROUP BY departure_airport
),
sums AS (
    SELECT c.departure_airport, c.month,
           sum(amount) FILTER (j.month < c.month) AS opening,
           sum(amount) FILTER (j.month = c.month AND kind = 'sold') AS sold,
           -sum(amount) FILTER (j.month = c.month AND kind = 'flown') AS flown,
           -sum(amount) FILTER (j.month = c.month AND kind = 'forfeited') AS forfeited,
           -sum(amount) FILTER (j.month = c.month AND kind = 'refunded') AS refunded,
           sum(amount) FILTER (j.month <= c.month) AS closing
    FROM calendar c
    JOIN journal j ON j.departure_airport IS NOT DISTINCT FROM c.departure_airport
    GROUP BY c.departure_airport, c.month
)
SELECT departure_airport, month,
       coalesce(COLUMNS(* EXCLUDE (departure_airport, month)), 0)::DECIMAL(20, 2)
FROM sums
