SELECT owner_id, CAST(hour(datetime) AS INTEGER) AS hour, count(*) AS entries,
  count(*) / sum(count(*)) OVER (PARTITION BY owner_id) AS share
FROM recent GROUP BY owner_id, hour(datetime)
