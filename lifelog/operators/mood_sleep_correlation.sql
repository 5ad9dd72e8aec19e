, da AS (SELECT owner_id, day, ((200 * sum(mood_value) + count(*)) // (2 * count(*))) / 100.0 AS avg_mood_value
         FROM details GROUP BY owner_id, day),
j AS (SELECT m.owner_id, m.date, max(m.duration_hours) AS sleep_hours, da.avg_mood_value
      FROM main_per_day m JOIN da ON da.owner_id = m.owner_id AND da.day = m.date GROUP BY ALL)
SELECT owner_id, count(*) AS days,
  CASE WHEN var_pop(sleep_hours) > 0 AND var_pop(avg_mood_value) > 0 THEN corr(sleep_hours, avg_mood_value) END AS r,
  avg(sleep_hours) AS mean_hours, avg(avg_mood_value) AS mean_mood
FROM j GROUP BY owner_id HAVING count(*) >= 3
