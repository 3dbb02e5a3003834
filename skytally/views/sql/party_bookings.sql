SELECT book_ref, count(*) AS tickets
FROM tickets
WHERE book_ref IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
