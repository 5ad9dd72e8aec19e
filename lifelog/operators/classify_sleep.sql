SELECT owner_id, start_time, sleep_type FROM sleep_cols
