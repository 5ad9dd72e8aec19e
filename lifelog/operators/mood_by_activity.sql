, rb AS (SELECT DISTINCT b.owner_id, b.entry_id, b.tag FROM bridge b
         JOIN recent r ON r.owner_id = b.owner_id AND r.id = b.entry_id WHERE b.tag <> 0),
pt AS (SELECT rb.owner_id, rb.tag, count(*) AS entries, avg(d.mood_value) AS avg_mood, sum(d.mood_value) AS s
       FROM rb JOIN details d ON d.owner_id = rb.owner_id AND d.entry_id = rb.entry_id GROUP BY ALL),
tot AS (SELECT owner_id, count(*) AS n, sum(mood_value) AS s FROM details GROUP BY ALL)
SELECT pt.owner_id, pt.tag, t.name AS activity, pt.entries, pt.avg_mood,
  CASE WHEN tot.n > pt.entries THEN (tot.s - pt.s) / (tot.n - pt.entries) END AS avg_without,
  pt.avg_mood - CASE WHEN tot.n > pt.entries THEN (tot.s - pt.s) / (tot.n - pt.entries) END AS lift
FROM pt JOIN tot USING (owner_id) LEFT JOIN clean_tags t ON t.owner_id = pt.owner_id AND t.id = pt.tag
