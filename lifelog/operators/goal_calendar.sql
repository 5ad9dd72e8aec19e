, cal AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2018-01-01', DATE '2024-07-02', INTERVAL 1 DAY) t(d)),
gd AS (
  SELECT g.owner_id, g.goal_id, g.name, cal.d
  FROM goals_one g JOIN cal ON cal.d BETWEEN g.date AND coalesce(g.date_end, DATE '2024-07-01')
  WHERE g.date IS NOT NULL)
SELECT gd.owner_id, gd.goal_id, gd.name AS goal_name, gd.d AS calendar_day,
  CAST(CASE WHEN c.id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS goal_completed
FROM gd LEFT JOIN clean_goal_entries c ON c.owner_id = gd.owner_id AND c.goalId = gd.goal_id AND c.date = gd.d
