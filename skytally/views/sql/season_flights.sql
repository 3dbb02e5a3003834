SELECT * FROM flights WHERE month(scheduled_departure) IN (12, 1, 2)
