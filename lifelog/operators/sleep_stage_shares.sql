, a AS (SELECT owner_id, CAST(date_trunc('month', date) AS DATE) AS month,
    coalesce(sum(deep_sleep_minutes), 0) AS deep, coalesce(sum(light_sleep_minutes), 0) AS light,
    coalesce(sum(rem_sleep_minutes), 0) AS rem, coalesce(sum(wake_minutes), 0) AS wake
  FROM sleep_table WHERE sleep_log_type = 'stages' GROUP BY ALL)
SELECT owner_id, month, deep, light, rem, wake, deep + light + rem + wake AS total,
  CASE WHEN deep + light + rem + wake <> 0 THEN deep / (deep + light + rem + wake) END AS deep_share,
  CASE WHEN deep + light + rem + wake <> 0 THEN light / (deep + light + rem + wake) END AS light_share,
  CASE WHEN deep + light + rem + wake <> 0 THEN rem / (deep + light + rem + wake) END AS rem_share,
  CASE WHEN deep + light + rem + wake <> 0 THEN wake / (deep + light + rem + wake) END AS wake_share
FROM a
