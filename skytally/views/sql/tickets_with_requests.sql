SELECT ticket_no, book_ref, passenger_id
FROM tickets
WHERE regexp_matches(remarks, 'meal|pet|médical')
