, da AS (SELECT owner_id, day, ((200 * sum(mood_value) + count(*)) // (2 * count(*))) / 100.0 AS avg_mood_value
         FROM details GROUP BY owner_id, day)
SELECT m.owner_id, m.date, max(m.duration_hours) AS sleep_hours, max(m.sleep_quality_score) AS sleep_quality_score, da.avg_mood_value
FROM main_per_day m JOIN da ON da.owner_id = m.owner_id AND da.day = m.date GROUP BY ALL
