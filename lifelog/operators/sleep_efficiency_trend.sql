SELECT owner_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS logs,
  avg(efficiency) AS avg_efficiency, avg(minutes_asleep) AS avg_minutes_asleep
FROM sleep_cols WHERE main_sleep GROUP BY ALL
