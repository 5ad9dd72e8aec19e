, k AS (SELECT owner_id,
    CASE WHEN datetime = 0 THEN 'sentinel'
         WHEN datetime < -9223372036854 OR datetime > 9223372036854 THEN 'out_of_range'
         WHEN CAST(epoch_ms(datetime) AS DATE) < DATE '2018-01-01' THEN 'before_2018'
         WHEN CAST(epoch_ms(datetime) AS DATE) > DATE '2024-07-01' THEN 'future' END AS kind
  FROM cur_entries)
SELECT owner_id, kind, count(*) AS n FROM k WHERE kind IS NOT NULL GROUP BY ALL
