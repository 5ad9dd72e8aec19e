SELECT c.owner_id, c.id, c.goalId, c.date FROM clean_goal_entries c
WHERE NOT EXISTS (SELECT 1 FROM clean_goals g WHERE g.owner_id = c.owner_id AND g.goal_id = c.goalId)
