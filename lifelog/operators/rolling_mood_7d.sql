, days AS (SELECT DISTINCT owner_id, day FROM details)
SELECT a.owner_id, a.day, count(*) AS rolling_entries, avg(d.mood_value) AS rolling_avg
FROM days a JOIN details d ON d.owner_id = a.owner_id AND d.day BETWEEN a.day - 6 AND a.day
GROUP BY ALL
