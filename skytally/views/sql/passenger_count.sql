SELECT count(DISTINCT passenger_id) AS passengers FROM tickets WHERE passenger_id <> '0000 000000'
