SELECT g.owner_id, g.goal_id, g.name AS goal_name, strftime(c.date, '%B-%Y') AS MonthYear, count(*) AS completions
FROM clean_goal_entries c JOIN goals_one g ON g.owner_id = c.owner_id AND g.goal_id = c.goalId
WHERE c.date BETWEEN DATE '2018-01-01' AND DATE '2024-07-01'
GROUP BY ALL
