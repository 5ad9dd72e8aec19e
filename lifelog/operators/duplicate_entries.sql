WITH x AS (SELECT owner_id, backup_name, id, count(*) AS copies FROM journal_entries GROUP BY ALL)
SELECT * FROM x WHERE copies > 1
