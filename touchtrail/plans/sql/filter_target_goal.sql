SELECT * FROM hits WHERE goal = 5
