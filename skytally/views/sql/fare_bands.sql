SELECT floor(amount / 1000)::BIGINT * 1000 AS band, count(*) AS legs
FROM ticket_flights
WHERE amount IS NOT NULL
GROUP BY ALL
