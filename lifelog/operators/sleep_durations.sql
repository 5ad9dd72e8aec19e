SELECT owner_id, start_time, duration_milliseconds, duration_seconds, duration_minutes, duration_hours, duration_hhmmss FROM sleep_cols
