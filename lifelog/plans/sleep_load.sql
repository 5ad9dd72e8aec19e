SELECT * FROM sleep_table
