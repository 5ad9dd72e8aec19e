SELECT * FROM main_per_day
