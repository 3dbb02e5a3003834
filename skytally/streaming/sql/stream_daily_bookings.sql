SELECT book_date::DATE AS day, count(*) AS bookings,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS amount,
       min(total_amount) AS min_amount, max(total_amount) AS max_amount
FROM bookings
GROUP BY ALL
