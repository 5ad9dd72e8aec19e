, da AS (SELECT owner_id, day, ((200 * sum(mood_value) + count(*)) // (2 * count(*))) / 100.0 AS avg_mood_value
         FROM details GROUP BY owner_id, day)
SELECT owner_id, day, avg_mood_value, lag(day) OVER w AS prev_day,
  CAST(day - lag(day) OVER w AS INTEGER) AS gap_days, avg_mood_value - lag(avg_mood_value) OVER w AS change
FROM da WINDOW w AS (PARTITION BY owner_id ORDER BY day)
