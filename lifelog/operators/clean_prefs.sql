, firsts AS (
  SELECT owner_id, backup_name, key, arg_min(value, position) AS value
  FROM (SELECT DISTINCT * FROM journal_prefs)
  WHERE key IN ('AUTO_BACKUP_IS_ON', 'LAST_DAYS_IN_ROWS_NUMBER', 'DAYS_IN_ROW_LONGEST_CHAIN', 'LAST_ENTRY_CREATION_TIME')
  GROUP BY ALL),
piv AS (
  SELECT owner_id, backup_name, count(*) AS n,
    max(value) FILTER (WHERE key = 'AUTO_BACKUP_IS_ON') AS auto,
    max(value) FILTER (WHERE key = 'LAST_DAYS_IN_ROWS_NUMBER') AS cur,
    max(value) FILTER (WHERE key = 'DAYS_IN_ROW_LONGEST_CHAIN') AS longest,
    max(value) FILTER (WHERE key = 'LAST_ENTRY_CREATION_TIME') AS created
  FROM firsts GROUP BY ALL)
SELECT owner_id, backup_name,
  CASE auto WHEN 'true' THEN true WHEN 'false' THEN false END AS auto_backup_is_on,
  CASE WHEN regexp_full_match(cur, '-?[0-9]+') THEN TRY_CAST(cur AS BIGINT) END AS last_days_in_rows_number,
  CASE WHEN regexp_full_match(longest, '-?[0-9]+') THEN TRY_CAST(longest AS BIGINT) END AS days_in_row_longest_chain,
  CASE WHEN regexp_full_match(created, '-?[0-9]+') AND abs(TRY_CAST(created AS BIGINT)) <= 9223372036854
       THEN epoch_ms(TRY_CAST(created AS BIGINT)) END AS last_entry_creation_time
FROM piv WHERE n = 4
