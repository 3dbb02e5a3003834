SELECT min(amount) AS lowest_fare FROM ticket_flights WHERE amount > 0
