SELECT * FROM latest_enrolments
