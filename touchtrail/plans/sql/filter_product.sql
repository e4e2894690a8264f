SELECT * FROM hits WHERE ga_location = 'plan_plus'
