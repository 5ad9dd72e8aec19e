-- Cleaned current-snapshot tables as CTEs, shared by the query statements.
WITH
latest_entries AS (SELECT owner_id, max(backup_name) AS backup_name FROM journal_entries GROUP BY owner_id),
cur_entries AS (
  SELECT DISTINCT ON (e.owner_id, e.id) e.*
  FROM journal_entries e JOIN latest_entries l ON e.owner_id = l.owner_id AND e.backup_name = l.backup_name),
clean_entries AS (
  SELECT owner_id, id,
    CASE WHEN datetime = 0 OR datetime < -9223372036854 OR datetime > 9223372036854 THEN NULL
         ELSE epoch_ms(datetime) END AS datetime,
    mood, note, note_title,
    CAST(CASE WHEN datetime = 0 OR datetime < -9223372036854 OR datetime > 9223372036854 THEN NULL
         ELSE epoch_ms(datetime) END AS DATE) AS date
  FROM cur_entries),
bridge AS (
  SELECT owner_id, id AS entry_id, unnest(CASE WHEN len(tags) > 0 THEN tags ELSE [0::BIGINT] END) AS tag
  FROM cur_entries),
latest_moods AS (SELECT owner_id, max(backup_name) AS backup_name FROM journal_moods GROUP BY owner_id),
clean_moods AS (
  SELECT DISTINCT ON (m.owner_id, m.id) m.owner_id, m.id,
    CASE WHEN m.mood_group_order = 0 AND m.mood_group_id = 2 THEN 'Good'
         WHEN m.mood_group_order = 0 AND m.mood_group_id = 3 THEN 'Meh'
         WHEN m.mood_group_order = 0 AND m.mood_group_id = 4 THEN 'Bad'
         ELSE m.custom_name END AS custom_name,
    6 - m.mood_group_id AS mood_value, m.mood_group_id, m.mood_group_order,
    CASE WHEN m.createdAt = 0 OR m.createdAt < -9223372036854 OR m.createdAt > 9223372036854 THEN NULL
         ELSE epoch_ms(m.createdAt) END AS createdAt,
    CAST(CASE WHEN m.createdAt = 0 OR m.createdAt < -9223372036854 OR m.createdAt > 9223372036854 THEN NULL
         ELSE epoch_ms(m.createdAt) END AS DATE) AS date
  FROM journal_moods m JOIN latest_moods l ON m.owner_id = l.owner_id AND m.backup_name = l.backup_name),
mood_groups AS (
  SELECT * FROM (VALUES (1, 'The Best Days', 5), (2, 'The Good Days', 4), (3, 'The Meh Days', 3),
                        (4, 'The Bad Days', 2), (5, 'The Worst Days', 1)) AS g(id, name, value)),
latest_tags AS (SELECT owner_id, max(backup_name) AS backup_name FROM journal_tags GROUP BY owner_id),
clean_tags AS (
  SELECT DISTINCT ON (t.owner_id, t.id) t.owner_id, t.id, t.name,
    CASE WHEN t.createdAt = 0 OR t.createdAt < -9223372036854 OR t.createdAt > 9223372036854 THEN NULL
         ELSE epoch_ms(t.createdAt) END AS createdAt,
    t.id_tag_group,
    CAST(CASE WHEN t.createdAt = 0 OR t.createdAt < -9223372036854 OR t.createdAt > 9223372036854 THEN NULL
         ELSE epoch_ms(t.createdAt) END AS DATE) AS date
  FROM journal_tags t JOIN latest_tags l ON t.owner_id = l.owner_id AND t.backup_name = l.backup_name),
latest_groups AS (SELECT owner_id, max(backup_name) AS backup_name FROM journal_tag_groups GROUP BY owner_id),
clean_tag_groups AS (
  SELECT DISTINCT ON (g.owner_id, g.id) g.owner_id, g.id, g.name
  FROM journal_tag_groups g JOIN latest_groups l ON g.owner_id = l.owner_id AND g.backup_name = l.backup_name),
latest_goals AS (SELECT owner_id, max(backup_name) AS backup_name FROM journal_goals GROUP BY owner_id),
clean_goals AS (
  SELECT DISTINCT ON (g.owner_id, g.id) g.owner_id, g.id, g.goal_id,
    CASE WHEN g.created_at IN (0, -1) OR g.created_at < -9223372036854 OR g.created_at > 9223372036854 THEN NULL
         ELSE epoch_ms(g.created_at) END AS created_at,
    g.id_tag,
    CASE WHEN g.end_date IN (0, -1) OR g.end_date < -9223372036854 OR g.end_date > 9223372036854 THEN NULL
         ELSE epoch_ms(g.end_date) END AS end_date,
    g.name, g.note,
    CAST(CASE WHEN g.created_at IN (0, -1) OR g.created_at < -9223372036854 OR g.created_at > 9223372036854 THEN NULL
         ELSE epoch_ms(g.created_at) END AS DATE) AS date,
    CAST(CASE WHEN g.end_date IN (0, -1) OR g.end_date < -9223372036854 OR g.end_date > 9223372036854 THEN NULL
         ELSE epoch_ms(g.end_date) END AS DATE) AS date_end
  FROM journal_goals g JOIN latest_goals l ON g.owner_id = l.owner_id AND g.backup_name = l.backup_name),
goals_one AS (
  SELECT * FROM clean_goals QUALIFY row_number() OVER (PARTITION BY owner_id, goal_id ORDER BY id) = 1),
latest_checkins AS (SELECT owner_id, max(backup_name) AS backup_name FROM goal_checkins GROUP BY owner_id),
clean_goal_entries AS (
  SELECT DISTINCT ON (c.owner_id, c.id) c.owner_id, c.id, c.goalId,
    CASE WHEN c.createdAt = 0 OR c.createdAt < -9223372036854 OR c.createdAt > 9223372036854 THEN NULL
         ELSE epoch_ms(c.createdAt) END AS createdAt,
    CAST(CASE WHEN c.createdAt = 0 OR c.createdAt < -9223372036854 OR c.createdAt > 9223372036854 THEN NULL
         ELSE epoch_ms(c.createdAt) END AS DATE) AS date
  FROM goal_checkins c JOIN latest_checkins l ON c.owner_id = l.owner_id AND c.backup_name = l.backup_name),
recent AS (SELECT * FROM clean_entries WHERE date > DATE '2024-07-01' - INTERVAL 90 DAY),
details AS (
  SELECT e.owner_id, e.date AS day, e.datetime AS entry_datetime, e.id AS entry_id, e.mood AS mood_id,
         m.custom_name AS mood_name, m.mood_group_id AS mood_group, m.mood_value, g.name AS mood_group_name
  FROM recent e JOIN clean_moods m ON e.owner_id = m.owner_id AND e.mood = m.id
  JOIN mood_groups g ON g.id = m.mood_group_id),
occ AS (
  SELECT owner_id, response_name, fetched_at, log,
    CASE WHEN regexp_full_match(log.startTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
         THEN TRY_CAST(log.startTime AS TIMESTAMP) END AS start_time,
    CASE WHEN regexp_full_match(log.endTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
         THEN TRY_CAST(log.endTime AS TIMESTAMP) END AS end_time,
    CASE WHEN regexp_full_match(log.dateOfSleep, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(log.dateOfSleep AS DATE) END AS date
  FROM (SELECT owner_id, response_name, fetched_at, unnest(sleep) AS log FROM sleep_responses)),
kept_logs AS (
  SELECT * FROM occ WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY owner_id, start_time
                             ORDER BY fetched_at DESC, response_name DESC) = 1),
sleep_flat AS (
  SELECT owner_id, date,
    coalesce(log.duration, 0) AS ms,
    start_time, end_time, log
  FROM kept_logs),
sleep_cols AS (
  SELECT owner_id, date,
    ms AS duration_milliseconds,
    CAST(round_even(ms / 1000, 0) AS BIGINT) AS duration_seconds,
    CAST(round_even(ms / 60000, 0) AS BIGINT) AS duration_minutes,
    (floor(ms / 360000) + CASE WHEN (8.0 * (ms / 3600000.0) - (floor(ms / 360000) + 0.5)) + 2.0 * (ms / 3600000.0) > 0 THEN 1
                              WHEN (8.0 * (ms / 3600000.0) - (floor(ms / 360000) + 0.5)) + 2.0 * (ms / 3600000.0) < 0 THEN 0
                              ELSE floor(ms / 360000) % 2 END) / 10.0 AS duration_hours,
    CASE WHEN ms // 86400000 <> 0 THEN printf('%d %s, ', ms // 86400000, CASE WHEN abs(ms // 86400000) = 1 THEN 'day' ELSE 'days' END) ELSE '' END
      || printf('%d:%02d:%02d', (ms % 86400000) // 3600000, (ms % 3600000) // 60000, (ms % 60000) // 1000)
      || CASE WHEN ms % 1000 <> 0 THEN printf('.%06d', (ms % 1000) * 1000) ELSE '' END AS duration_hhmmss,
    CASE WHEN hour(start_time) BETWEEN 8 AND 18 AND round_even(ms / 3600000, 0) <= 3 THEN 'nap'
         WHEN CAST(start_time AS DATE) = CAST(end_time AS DATE) AND hour(start_time) BETWEEN 7 AND 18
              AND round_even(ms / 3600000, 0) <= 6 THEN 'nap'
         WHEN CAST(start_time AS DATE) = CAST(end_time AS DATE) AND round_even(ms / 3600000, 0) > 3 THEN 'full'
         WHEN CAST(start_time AS DATE) <> CAST(end_time AS DATE) THEN 'full'
         ELSE 'nap' END AS sleep_type,
    start_time, strftime(start_time, '%Y-%m-%d %H:%M') AS start_time_ymdhm,
    end_time, strftime(end_time, '%Y-%m-%d %H:%M') AS end_time_ymdhm,
    log.efficiency AS efficiency, log.minutesAsleep AS minutes_asleep, log.minutesAwake AS minutes_awake,
    log.isMainSleep AS main_sleep,
    log.levels.summary.deep.count AS deep_sleep_count, log.levels.summary.deep.minutes AS deep_sleep_minutes,
    log.levels.summary.light.count AS light_sleep_count, log.levels.summary.light.minutes AS light_sleep_minutes,
    log.levels.summary.rem.count AS rem_sleep_count, log.levels.summary.rem.minutes AS rem_sleep_minutes,
    log.levels.summary.wake.count AS wake_count, log.levels.summary.wake.minutes AS wake_minutes,
    CASE WHEN log.type = 'classic' THEN coalesce(len(list_filter(log.levels.data, lambda x: x.level = 'asleep')), 0) END AS asleep_count,
    log.levels.summary.asleep.minutes AS asleep_minutes,
    CASE WHEN log.type = 'classic' THEN coalesce(len(list_filter(log.levels.data, lambda x: x.level = 'awake')), 0) END AS awake_count,
    log.levels.summary.awake.minutes AS awake_minutes,
    CASE WHEN log.type = 'classic' THEN coalesce(len(list_filter(log.levels.data, lambda x: x.level = 'restless')), 0) END AS restless_count,
    log.levels.summary.restless.minutes AS restless_minutes,
    coalesce(log.type, 'unknown') AS sleep_log_type
  FROM sleep_flat),
sleep_table AS (
  SELECT * FROM sleep_cols WHERE date BETWEEN DATE '2024-07-01' - INTERVAL 90 DAY AND DATE '2024-07-01'),
main_per_day AS (
  SELECT owner_id, date, duration_hours,
    CASE WHEN duration_hours <= 2 THEN 0 WHEN duration_hours <= 4 THEN 1 WHEN duration_hours <= 6 THEN 2
         WHEN duration_hours <= 8 THEN 3 ELSE 4 END AS sleep_quality_score,
    CASE WHEN duration_hours <= 2 THEN 'Very Poor' WHEN duration_hours <= 4 THEN 'Poor'
         WHEN duration_hours <= 6 THEN 'Fair' WHEN duration_hours <= 8 THEN 'Good' ELSE 'Too Much' END AS sleep_quality_label
  FROM sleep_table WHERE sleep_type <> 'nap'
  QUALIFY duration_minutes = max(duration_minutes) OVER (PARTITION BY owner_id, date))
