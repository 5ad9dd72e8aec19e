, cal AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2018-01-01', DATE '2024-07-02', INTERVAL 1 DAY) t(d)),
gdays AS (
  SELECT g.owner_id, g.goal_id, g.name, cal.d,
    max(CASE WHEN c.id IS NOT NULL THEN 1 ELSE 0 END) AS done
  FROM goals_one g JOIN cal ON cal.d BETWEEN g.date AND coalesce(g.date_end, DATE '2024-07-01')
  LEFT JOIN clean_goal_entries c ON c.owner_id = g.owner_id AND c.goalId = g.goal_id AND c.date = cal.d
  WHERE g.date IS NOT NULL GROUP BY ALL)
SELECT owner_id, goal_id, name AS goal_name, count(*) AS days, sum(done) AS done_days, sum(done) / count(*) AS rate
FROM gdays GROUP BY ALL
