, g AS (SELECT owner_id, goal_id, id_tag, date AS lo, coalesce(date_end, DATE '2024-07-01') AS hi FROM goals_one gg
        WHERE date IS NOT NULL AND EXISTS (SELECT 1 FROM clean_tags t WHERE t.owner_id = gg.owner_id AND t.id = gg.id_tag)),
u AS (SELECT g.owner_id, g.goal_id, count(*) AS tag_uses, count(DISTINCT e.date) AS tag_days
      FROM g JOIN bridge b ON b.owner_id = g.owner_id AND b.tag = g.id_tag
      JOIN clean_entries e ON e.owner_id = b.owner_id AND e.id = b.entry_id
      WHERE e.date BETWEEN g.lo AND g.hi GROUP BY ALL),
c AS (SELECT g.owner_id, g.goal_id, count(DISTINCT c.date) AS checkin_days
      FROM g JOIN clean_goal_entries c ON c.owner_id = g.owner_id AND c.goalId = g.goal_id
      WHERE c.date BETWEEN g.lo AND g.hi GROUP BY ALL)
SELECT g.owner_id, g.goal_id, g.id_tag, coalesce(u.tag_uses, 0) AS tag_uses, coalesce(u.tag_days, 0) AS tag_days,
  coalesce(c.checkin_days, 0) AS checkin_days
FROM g LEFT JOIN u USING (owner_id, goal_id) LEFT JOIN c USING (owner_id, goal_id)
