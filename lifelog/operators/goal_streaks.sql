, cal AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2018-01-01', DATE '2024-07-02', INTERVAL 1 DAY) t(d)),
gdays AS (
  SELECT g.owner_id, g.goal_id, g.name, cal.d,
    max(CASE WHEN c.id IS NOT NULL THEN 1 ELSE 0 END) AS done
  FROM goals_one g JOIN cal ON cal.d BETWEEN g.date AND coalesce(g.date_end, DATE '2024-07-01')
  LEFT JOIN clean_goal_entries c ON c.owner_id = g.owner_id AND c.goalId = g.goal_id AND c.date = cal.d
  WHERE g.date IS NOT NULL GROUP BY ALL)
, numbered AS (SELECT owner_id, goal_id, d, d - CAST(row_number() OVER (PARTITION BY owner_id, goal_id ORDER BY d) AS INTEGER) AS g
             FROM gdays WHERE done = 1),
runs AS (SELECT owner_id, goal_id, g, max(d) AS e, count(*) AS len FROM numbered GROUP BY owner_id, goal_id, g),
span AS (SELECT owner_id, goal_id, count(*) AS days, max(d) AS last_day FROM gdays GROUP BY ALL)
SELECT s.owner_id, s.goal_id, s.days, coalesce(max(r.len), 0) AS longest_streak,
  coalesce(max(r.len) FILTER (WHERE r.e = s.last_day), 0) AS current_streak
FROM span s LEFT JOIN runs r ON r.owner_id = s.owner_id AND r.goal_id = s.goal_id GROUP BY ALL
