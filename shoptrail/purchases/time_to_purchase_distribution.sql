WITH spans AS (
    SELECT date_trunc('week', DATE '1970-01-01' + floor(max(timestamp_trans) / 86400)::INT)::DATE
               AS week_start,
           max(timestamp_trans::BIGINT - timestamp_page) AS span
    FROM staged_views JOIN staged_trans USING (user_id, session_id)
    GROUP BY user_id, session_id
), placed AS (
    SELECT *,
           count(*) OVER (PARTITION BY week_start ORDER BY span) AS reached,
           count(*) OVER (PARTITION BY week_start) AS total
    FROM spans
)
SELECT week_start,
       count(*) AS session_count,
       count(*) FILTER (span < 0) AS negative_count,
       min(span) FILTER (reached * 100 >= total * 50) AS p50,
       min(span) FILTER (reached * 100 >= total * 90) AS p90,
       min(span) FILTER (reached * 100 >= total * 99) AS p99
FROM placed
GROUP BY week_start
