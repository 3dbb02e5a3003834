WITH purchases AS (
    SELECT passenger_id, book_date
    FROM tickets
    JOIN bookings USING (book_ref)
    WHERE passenger_id <> '0000 000000' AND book_date IS NOT NULL
),
cohorts AS (
    SELECT passenger_id, date_trunc('month', min(book_date))::DATE AS cohort,
           count(*) OVER (PARTITION BY cohort) AS size
    FROM purchases
    GROUP BY passenger_id
)
SELECT cohort, date_diff('month', cohort, book_date)::INT AS months_since,
       count(DISTINCT passenger_id) AS passengers, passengers / size AS retained
FROM purchases
JOIN cohorts USING (passenger_id)
GROUP BY cohort, months_since, size
