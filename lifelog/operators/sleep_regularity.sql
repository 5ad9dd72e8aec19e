SELECT owner_id, count(*) AS nights, avg((60 * hour(start_time) + minute(start_time) + 720) % 1440) AS mean_bed,
  stddev_pop((60 * hour(start_time) + minute(start_time) + 720) % 1440) AS sd_bed
FROM sleep_table WHERE sleep_type = 'full' GROUP BY ALL
