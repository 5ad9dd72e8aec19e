WITH names AS (SELECT DISTINCT owner_id, backup_name FROM journal_entries),
ranked AS (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY backup_name DESC) AS r FROM names),
pair AS (SELECT owner_id, max(backup_name) FILTER (WHERE r = 1) AS new_backup, max(backup_name) FILTER (WHERE r = 2) AS old_backup
         FROM ranked GROUP BY owner_id HAVING count(*) >= 2),
o AS (SELECT DISTINCT ON (e.owner_id, e.id) e.* FROM journal_entries e JOIN pair p ON p.owner_id = e.owner_id AND e.backup_name = p.old_backup),
n AS (SELECT DISTINCT ON (e.owner_id, e.id) e.* FROM journal_entries e JOIN pair p ON p.owner_id = e.owner_id AND e.backup_name = p.new_backup),
d AS (
  SELECT coalesce(o.owner_id, n.owner_id) AS owner_id, coalesce(o.id, n.id) AS id,
    CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'deleted'
         WHEN o.datetime IS DISTINCT FROM n.datetime OR o.mood IS DISTINCT FROM n.mood OR o.note IS DISTINCT FROM n.note
           OR o.note_title IS DISTINCT FROM n.note_title OR o.tags IS DISTINCT FROM n.tags THEN 'changed' END AS change
  FROM o FULL JOIN n ON o.owner_id = n.owner_id AND o.id = n.id)
SELECT d.owner_id, d.id, d.change, p.old_backup, p.new_backup FROM d JOIN pair p USING (owner_id) WHERE d.change IS NOT NULL
