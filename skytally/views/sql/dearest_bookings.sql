SELECT *
FROM bookings
ORDER BY total_amount DESC NULLS LAST, book_ref
LIMIT 10
