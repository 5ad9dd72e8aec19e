WITH f AS (
  SELECT owner_id, path, regexp_extract(path, '[^/]*$') AS file_name, modification_time FROM backup_files),
n AS (
  SELECT *, CASE WHEN regexp_full_match(file_name, 'backup_[0-9]{4}_[0-9]{2}_[0-9]{2}\.journal')
    THEN TRY_CAST(replace(substr(file_name, 8, 10), '_', '-') AS DATE) END AS file_day FROM f),
p AS (SELECT owner_id, path, file_name, modification_time, file_day FROM n WHERE file_day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY (file_day = DATE '2024-07-01') DESC, modification_time DESC, path DESC) = 1),
l AS (SELECT owner_id, max(backup_name) AS landed_name FROM journal_entries GROUP BY owner_id)
SELECT p.*, l.landed_name FROM p LEFT JOIN l USING (owner_id)
WHERE l.landed_name IS NULL OR p.file_name <> l.landed_name
