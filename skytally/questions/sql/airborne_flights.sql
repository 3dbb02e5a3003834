SELECT count(*) AS cnt FROM flights WHERE status = 'Departed'
