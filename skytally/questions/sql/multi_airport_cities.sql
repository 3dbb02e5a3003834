SELECT city, count(*) AS cnt FROM airports GROUP BY ALL HAVING cnt > 1
