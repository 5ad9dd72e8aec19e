, c AS (
  SELECT owner_id, goalId, count(*) AS n, min(date) AS first_checkin, max(date) AS last_checkin
  FROM clean_goal_entries GROUP BY ALL)
SELECT g.owner_id, g.goal_id, g.name AS goal_name, g.note AS goal_note, tg.name AS tag_group, t.name AS tag_name,
  g.created_at AS goal_start, g.date_end AS goal_end, coalesce(c.n, 0) AS times_completed,
  c.first_checkin, c.last_checkin
FROM goals_one g
LEFT JOIN clean_tags t ON t.owner_id = g.owner_id AND t.id = g.id_tag
LEFT JOIN clean_tag_groups tg ON tg.owner_id = t.owner_id AND tg.id = t.id_tag_group
LEFT JOIN c ON c.owner_id = g.owner_id AND c.goalId = g.goal_id
