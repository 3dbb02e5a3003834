"""Jobs that report on passengers, their journeys and their seats."""
