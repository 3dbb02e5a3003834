WITH sold AS (
    SELECT book_ref, count(*) AS n, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM ticket_flights)
    JOIN tickets USING (ticket_no)
    WHERE book_ref IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(b.book_ref, s.book_ref) AS book_ref, total_amount,
       coalesce(n, 0) AS legs,
       coalesce(amount, 0)::DECIMAL(20, 2) AS legs_amount,
       CASE WHEN b.book_ref IS NULL THEN 'no_booking'
            WHEN legs = 0 THEN 'no_legs'
            WHEN total_amount IS NULL THEN 'no_total'
            WHEN total_amount <> legs_amount THEN 'mismatch' END AS finding
FROM bookings b
FULL JOIN sold s ON s.book_ref = b.book_ref
WHERE finding IS NOT NULL
