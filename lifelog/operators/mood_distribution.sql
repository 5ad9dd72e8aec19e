SELECT owner_id, mood_group, mood_group_name, count(*) AS entries,
  count(*) / sum(count(*)) OVER (PARTITION BY owner_id) AS share
FROM details GROUP BY owner_id, mood_group, mood_group_name
