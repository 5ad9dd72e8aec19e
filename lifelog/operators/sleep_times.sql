SELECT owner_id, start_time, end_time, date, start_time_ymdhm, end_time_ymdhm FROM sleep_cols
