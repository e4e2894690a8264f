SELECT * FROM hits WHERE src IN ('adriver', 'bq')
