SELECT * FROM hits WHERE hittimestamp >= 1561939200000 AND hittimestamp < 1572566400000
