SELECT r.owner_id, t.name AS sleep_status, count(t.name) AS "count"
FROM recent r
JOIN bridge b ON b.owner_id = r.owner_id AND b.entry_id = r.id
JOIN clean_tags t ON t.owner_id = b.owner_id AND t.id = b.tag
JOIN clean_tag_groups g ON g.owner_id = t.owner_id AND g.id = t.id_tag_group
WHERE g.name = 'Sleep'
GROUP BY ALL
