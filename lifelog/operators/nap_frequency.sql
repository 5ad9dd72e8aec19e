SELECT owner_id, CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(week(date) AS INTEGER) AS iso_week,
  count(*) AS naps, sum(duration_minutes) AS nap_minutes
FROM sleep_table WHERE sleep_type = 'nap' GROUP BY ALL
