SELECT * FROM clean_goals
