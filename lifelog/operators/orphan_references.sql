, k AS (
  SELECT owner_id, 'entry_mood' AS kind FROM clean_entries e
    WHERE NOT EXISTS (SELECT 1 FROM clean_moods m WHERE m.owner_id = e.owner_id AND m.id = e.mood)
  UNION ALL SELECT owner_id, 'entry_tag' FROM bridge b WHERE b.tag <> 0
    AND NOT EXISTS (SELECT 1 FROM clean_tags t WHERE t.owner_id = b.owner_id AND t.id = b.tag)
  UNION ALL SELECT owner_id, 'tag_group' FROM clean_tags t
    WHERE NOT EXISTS (SELECT 1 FROM clean_tag_groups g WHERE g.owner_id = t.owner_id AND g.id = t.id_tag_group)
  UNION ALL SELECT owner_id, 'goal_tag' FROM clean_goals g WHERE g.id_tag <> -1
    AND NOT EXISTS (SELECT 1 FROM clean_tags t WHERE t.owner_id = g.owner_id AND t.id = g.id_tag)
  UNION ALL SELECT owner_id, 'checkin_goal' FROM clean_goal_entries c
    WHERE NOT EXISTS (SELECT 1 FROM clean_goals g WHERE g.owner_id = c.owner_id AND g.goal_id = c.goalId)
  UNION ALL SELECT owner_id, 'mood_group' FROM clean_moods m WHERE m.mood_group_id IS NULL OR m.mood_group_id NOT BETWEEN 1 AND 5)
SELECT owner_id, kind, count(*) AS n FROM k GROUP BY ALL
