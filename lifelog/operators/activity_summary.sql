, joined AS (
  SELECT r.owner_id, g.name AS "group", t.name AS activity
  FROM recent r
  LEFT JOIN bridge b ON b.owner_id = r.owner_id AND b.entry_id = r.id
  LEFT JOIN clean_tags t ON t.owner_id = b.owner_id AND t.id = b.tag
  LEFT JOIN clean_tag_groups g ON g.owner_id = t.owner_id AND g.id = t.id_tag_group),
counted AS (SELECT owner_id, "group", activity, count(activity) AS "count" FROM joined GROUP BY ALL)
SELECT owner_id, "group", activity, "count" FROM counted
QUALIFY row_number() OVER (PARTITION BY owner_id, "group" ORDER BY "count" DESC, activity ASC NULLS FIRST) <= 10
