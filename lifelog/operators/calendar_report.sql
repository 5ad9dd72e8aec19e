, counted AS (
  SELECT owner_id, date AS day, count(*) AS entries FROM clean_entries
  WHERE date BETWEEN DATE '2018-01-01' AND DATE '2024-07-01' GROUP BY ALL),
days AS (
  SELECT owner_id, unnest(generate_series(min(day), DATE '2024-07-01', INTERVAL 1 DAY))::DATE AS day
  FROM counted GROUP BY owner_id),
filled AS (
  SELECT owner_id, day, coalesce(entries, 0) AS entries,
    count(entries) OVER (PARTITION BY owner_id ORDER BY day) AS run
  FROM days LEFT JOIN counted USING (owner_id, day))
SELECT owner_id, day, entries,
  CASE WHEN entries > 0 THEN 0 ELSE count(*) OVER (PARTITION BY owner_id, run) - 1 END AS gap_days
FROM filled
