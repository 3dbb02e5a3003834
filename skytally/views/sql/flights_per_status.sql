SELECT status, count(*) AS flights FROM flights GROUP BY ALL
