SELECT DISTINCT r.owner_id, r.date AS day, t.name AS sleep_status,
  CAST(CASE t.name WHEN 'good sleep' THEN 3 WHEN 'medium sleep' THEN 2 WHEN 'bad sleep' THEN 1 ELSE 0 END AS INTEGER) AS value
FROM recent r
JOIN bridge b ON b.owner_id = r.owner_id AND b.entry_id = r.id
JOIN clean_tags t ON t.owner_id = b.owner_id AND t.id = b.tag
WHERE b.tag IN (75, 76, 77, 152)
