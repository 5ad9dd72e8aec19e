SELECT owner_id, CAST(dayofweek(day) AS BIGINT) AS weekday, dayname(day) AS day_name, count(*) AS entries, avg(mood_value) AS avg_mood
FROM details GROUP BY ALL
