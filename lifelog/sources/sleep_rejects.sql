SELECT owner_id, response_name, log_id, reason FROM (
  SELECT DISTINCT owner_id, response_name, fetched_at, log, log.logId AS log_id,
    CASE WHEN start_time IS NULL THEN 'bad_start' WHEN end_time IS NULL THEN 'bad_end' ELSE 'bad_date' END AS reason
  FROM occ WHERE start_time IS NULL OR end_time IS NULL OR date IS NULL)
