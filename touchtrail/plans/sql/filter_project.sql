SELECT * FROM hits WHERE projectid = 2
