SELECT owner_id,
  count(*) FILTER (WHERE dayofweek(day) IN (0, 6)) AS weekend_entries,
  count(*) FILTER (WHERE dayofweek(day) NOT IN (0, 6)) AS weekday_entries,
  avg(mood_value) FILTER (WHERE dayofweek(day) IN (0, 6)) AS weekend_avg,
  avg(mood_value) FILTER (WHERE dayofweek(day) NOT IN (0, 6)) AS weekday_avg,
  avg(mood_value) FILTER (WHERE dayofweek(day) IN (0, 6)) - avg(mood_value) FILTER (WHERE dayofweek(day) NOT IN (0, 6)) AS gap
FROM details GROUP BY owner_id
