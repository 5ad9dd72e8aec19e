SELECT * FROM sleep_cols
