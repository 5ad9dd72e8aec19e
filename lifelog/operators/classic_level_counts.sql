SELECT owner_id, start_time, asleep_count, awake_count, restless_count FROM sleep_cols
