SELECT owner_id, sleep_quality_label, max(sleep_quality_score) AS score, count(DISTINCT date) AS nights
FROM main_per_day GROUP BY ALL
