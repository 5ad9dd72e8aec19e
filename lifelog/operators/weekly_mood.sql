SELECT owner_id, CAST(isoyear(day) AS INTEGER) AS iso_year, CAST(week(day) AS INTEGER) AS iso_week,
  count(*) AS entries, avg(mood_value) AS avg_mood
FROM details GROUP BY ALL
