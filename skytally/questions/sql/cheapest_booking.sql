SELECT min(total_amount) AS min_amount FROM bookings
