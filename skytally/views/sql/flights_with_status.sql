SELECT * FROM flights WHERE status = 'Departed'
