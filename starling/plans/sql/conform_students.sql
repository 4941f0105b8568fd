SELECT * FROM conformed_students
