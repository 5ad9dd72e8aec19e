, s AS (SELECT DISTINCT b.owner_id, b.entry_id, b.tag FROM bridge b
        JOIN recent r ON r.owner_id = b.owner_id AND r.id = b.entry_id WHERE b.tag <> 0)
SELECT a.owner_id, a.tag AS tag_a, b.tag AS tag_b, count(*) AS entries
FROM s a JOIN s b ON a.owner_id = b.owner_id AND a.entry_id = b.entry_id AND a.tag < b.tag
GROUP BY ALL
