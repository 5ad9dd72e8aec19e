, b AS (SELECT owner_id, count(*) AS entries, count(DISTINCT date) AS active_days, min(date) AS first_day, max(date) AS last_day
        FROM clean_entries GROUP BY ALL),
a AS (SELECT e.owner_id, avg(m.mood_value) AS avg_mood FROM clean_entries e JOIN clean_moods m ON m.owner_id = e.owner_id AND m.id = e.mood GROUP BY ALL),
g AS (SELECT owner_id, count(DISTINCT goal_id) AS goals FROM clean_goals GROUP BY ALL),
s AS (SELECT owner_id, count(DISTINCT date) AS sleep_nights FROM sleep_cols GROUP BY ALL)
SELECT b.*, a.avg_mood, coalesce(g.goals, 0) AS goals, coalesce(s.sleep_nights, 0) AS sleep_nights
FROM b LEFT JOIN a USING (owner_id) LEFT JOIN g USING (owner_id) LEFT JOIN s USING (owner_id)
