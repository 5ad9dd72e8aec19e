WITH f AS (
  SELECT owner_id, length, modification_time, regexp_extract(path, '[^/]*$') AS file_name FROM backup_files),
n AS (
  SELECT *, CASE WHEN regexp_full_match(file_name, 'backup_[0-9]{4}_[0-9]{2}_[0-9]{2}\.journal')
    THEN TRY_CAST(replace(substr(file_name, 8, 10), '_', '-') AS DATE) END AS file_day FROM f)
SELECT owner_id, count(*) AS files, count(file_day) AS backups, sum(length) AS bytes,
  max(modification_time) AS newest, max(file_day) AS newest_backup_day
FROM n GROUP BY owner_id
