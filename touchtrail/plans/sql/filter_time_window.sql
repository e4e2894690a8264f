SELECT * FROM hits WHERE hittimestamp >= 1569888000000 AND hittimestamp < 1572566400000
