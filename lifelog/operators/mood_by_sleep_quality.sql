, bands AS (SELECT DISTINCT owner_id, date, sleep_quality_label FROM main_per_day)
SELECT b.owner_id, b.sleep_quality_label, count(DISTINCT b.date) AS days, count(*) AS entries, avg(d.mood_value) AS avg_mood
FROM bands b JOIN details d ON d.owner_id = b.owner_id AND d.day = b.date GROUP BY ALL
