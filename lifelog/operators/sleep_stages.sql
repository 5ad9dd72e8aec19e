SELECT owner_id, start_time, deep_sleep_count, deep_sleep_minutes, light_sleep_count, light_sleep_minutes, rem_sleep_count, rem_sleep_minutes, wake_count, wake_minutes, asleep_minutes, awake_minutes, restless_minutes FROM sleep_cols
