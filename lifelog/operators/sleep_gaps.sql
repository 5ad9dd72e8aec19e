, covered AS (
  SELECT DISTINCT owner_id, unnest(generate_series(CAST(fetched_at AS DATE) - 90, CAST(fetched_at AS DATE), INTERVAL 1 DAY))::DATE AS day
  FROM sleep_responses),
days AS (
  SELECT owner_id, unnest(generate_series(min(day), DATE '2024-07-01', INTERVAL 1 DAY))::DATE AS day FROM covered GROUP BY owner_id),
missing AS (
  SELECT d.owner_id, d.day, CASE WHEN c.day IS NULL THEN 'not_downloaded' ELSE 'no_log' END AS cause
  FROM days d LEFT JOIN covered c USING (owner_id, day)
  WHERE NOT EXISTS (SELECT 1 FROM sleep_cols s WHERE s.owner_id = d.owner_id AND s.date = d.day AND s.sleep_type = 'full')),
numbered AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY owner_id, cause ORDER BY day) AS INTEGER) AS run FROM missing)
SELECT owner_id, min(day) AS from_day, max(day) AS to_day, count(*) AS nights, cause
FROM numbered GROUP BY owner_id, cause, run
