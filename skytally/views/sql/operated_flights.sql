SELECT * FROM flights WHERE status <> 'Cancelled'
