SELECT flight_id, scheduled_departure::DATE - 14 AS deadline FROM flights
