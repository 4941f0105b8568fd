SELECT * FROM conformed_calendar
