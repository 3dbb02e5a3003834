SELECT strftime(min(scheduled_departure), '%d.%m.%Y') AS min_shed_dep
FROM flights
HAVING count(*) > 0
