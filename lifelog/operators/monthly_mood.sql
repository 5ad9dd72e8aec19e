SELECT e.owner_id, CAST(date_trunc('month', e.date) AS DATE) AS month, strftime(e.date, '%B-%Y') AS MonthYear,
  count(*) AS entries, count(DISTINCT e.date) AS active_days, avg(m.mood_value) AS avg_mood
FROM clean_entries e JOIN clean_moods m ON e.owner_id = m.owner_id AND e.mood = m.id
JOIN mood_groups g ON g.id = m.mood_group_id
WHERE e.date IS NOT NULL GROUP BY ALL
