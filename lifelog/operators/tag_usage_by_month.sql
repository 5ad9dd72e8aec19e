SELECT b.owner_id, b.tag, CAST(date_trunc('month', e.date) AS DATE) AS month, t.name AS activity, g.name AS tag_group, count(*) AS uses
FROM bridge b JOIN clean_entries e ON e.owner_id = b.owner_id AND e.id = b.entry_id
LEFT JOIN clean_tags t ON t.owner_id = b.owner_id AND t.id = b.tag
LEFT JOIN clean_tag_groups g ON g.owner_id = t.owner_id AND g.id = t.id_tag_group
WHERE e.date IS NOT NULL AND b.tag <> 0 GROUP BY ALL
