, o AS (SELECT DISTINCT owner_id, response_name, fetched_at, log, start_time FROM occ
        WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND date IS NOT NULL),
a AS (SELECT owner_id, start_time, count(DISTINCT (response_name, fetched_at)) AS responses,
        count(DISTINCT log) AS versions, arg_max(response_name, (fetched_at, response_name)) AS kept_response
      FROM o GROUP BY ALL)
SELECT * FROM a WHERE responses >= 2 AND versions >= 2
