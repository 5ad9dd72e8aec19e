SELECT owner_id, day, ((200 * sum(mood_value) + count(*)) // (2 * count(*))) / 100.0 AS avg_mood_value
FROM details GROUP BY owner_id, day
