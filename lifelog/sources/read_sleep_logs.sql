SELECT owner_id, start_time, log.logId AS log_id, response_name, fetched_at, date
FROM kept_logs WHERE date BETWEEN DATE '2024-07-01' - INTERVAL 90 DAY AND DATE '2024-07-01'
