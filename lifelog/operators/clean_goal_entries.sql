SELECT * FROM clean_goal_entries
