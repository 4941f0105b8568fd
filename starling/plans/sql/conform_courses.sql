SELECT * FROM conformed_courses
