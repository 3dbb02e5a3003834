SELECT date_trunc('month', book_date)::DATE AS month, count(*) AS bookings,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS amount
FROM bookings
GROUP BY ALL
