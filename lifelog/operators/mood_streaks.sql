, d AS (SELECT DISTINCT owner_id, date FROM clean_entries WHERE date IS NOT NULL AND date <= DATE '2024-07-01'),
numbered AS (SELECT owner_id, date, date - CAST(row_number() OVER (PARTITION BY owner_id ORDER BY date) AS INTEGER) AS g FROM d),
runs AS (SELECT owner_id, g, max(date) AS e, count(*) AS len FROM numbered GROUP BY owner_id, g),
s AS (SELECT owner_id, max(e) AS last_entry_day, max(len) AS longest_chain FROM runs GROUP BY ALL),
pr AS (SELECT p.owner_id, p.key, arg_min(p.value, p.position) AS value FROM (SELECT DISTINCT * FROM journal_prefs) p
       JOIN (SELECT owner_id, max(backup_name) AS backup_name FROM journal_prefs GROUP BY ALL) l USING (owner_id, backup_name)
       WHERE p.key IN ('AUTO_BACKUP_IS_ON', 'LAST_DAYS_IN_ROWS_NUMBER', 'DAYS_IN_ROW_LONGEST_CHAIN', 'LAST_ENTRY_CREATION_TIME')
       GROUP BY ALL),
rep AS (SELECT owner_id,
          CASE WHEN regexp_full_match(max(value) FILTER (WHERE key = 'LAST_DAYS_IN_ROWS_NUMBER'), '-?[0-9]+')
               THEN TRY_CAST(max(value) FILTER (WHERE key = 'LAST_DAYS_IN_ROWS_NUMBER') AS BIGINT) END AS reported_current,
          CASE WHEN regexp_full_match(max(value) FILTER (WHERE key = 'DAYS_IN_ROW_LONGEST_CHAIN'), '-?[0-9]+')
               THEN TRY_CAST(max(value) FILTER (WHERE key = 'DAYS_IN_ROW_LONGEST_CHAIN') AS BIGINT) END AS reported_longest
        FROM pr GROUP BY owner_id HAVING count(*) = 4)
SELECT s.owner_id, s.last_entry_day, runs.len AS current_chain, s.longest_chain, rep.reported_current, rep.reported_longest
FROM s JOIN runs ON runs.owner_id = s.owner_id AND runs.e = s.last_entry_day
LEFT JOIN rep ON rep.owner_id = s.owner_id
