SELECT owner_id, CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(week(date) AS INTEGER) AS iso_week,
  count(DISTINCT date) AS nights, count(*) AS logs, avg(duration_minutes / 60.0) AS avg_hours, avg(efficiency) AS avg_efficiency
FROM sleep_table WHERE sleep_type = 'full' GROUP BY ALL
