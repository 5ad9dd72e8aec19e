, rated AS (
  SELECT e.owner_id, e.id, m.mood_value, e.note_title, e.note
  FROM clean_entries e JOIN clean_moods m ON e.owner_id = m.owner_id AND e.mood = m.id
  JOIN mood_groups g ON m.mood_group_id = g.id),
held AS (
  SELECT DISTINCT owner_id, id, mood_value, unnest(
    regexp_extract_all(lower(nfc_normalize(coalesce(note_title, ''))), '\p{L}[\p{L}\p{M}]*')
    || regexp_extract_all(lower(nfc_normalize(coalesce(note, ''))), '\p{L}[\p{L}\p{M}]*')) AS word
  FROM rated),
owners AS (SELECT owner_id, avg(mood_value) AS owner_avg FROM rated GROUP BY owner_id)
SELECT owner_id, word, count(*) AS entries, avg(mood_value) AS avg_mood, any_value(owner_avg) AS owner_avg
FROM held JOIN owners USING (owner_id) GROUP BY owner_id, word
