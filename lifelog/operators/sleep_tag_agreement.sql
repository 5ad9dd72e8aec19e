, st AS (SELECT DISTINCT r.owner_id, r.date AS day, t.name AS sleep_status,
    CASE t.name WHEN 'good sleep' THEN 3 WHEN 'medium sleep' THEN 2 WHEN 'bad sleep' THEN 1 ELSE 0 END AS value
  FROM recent r JOIN bridge b ON b.owner_id = r.owner_id AND b.entry_id = r.id
  JOIN clean_tags t ON t.owner_id = b.owner_id AND t.id = b.tag WHERE b.tag IN (75, 76, 77, 152)),
j AS (SELECT owner_id, day, max(value) AS journal_value FROM st GROUP BY ALL),
m AS (SELECT owner_id, date AS day, max(sleep_quality_score) AS tracker_score, max(duration_hours) AS tracker_hours
      FROM main_per_day GROUP BY ALL)
SELECT j.owner_id, j.day, CAST(j.journal_value AS INTEGER) AS journal_value, m.tracker_score, m.tracker_hours
FROM j JOIN m USING (owner_id, day)
