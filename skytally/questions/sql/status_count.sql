SELECT count(DISTINCT status) AS cnt FROM flights
