SELECT book_ref, strftime(book_date, '%d.%m.%Y') AS booked_on FROM bookings
