WITH lines AS (
    SELECT 'views' AS log_name, 50 AS detail_limit, * FROM view_lines
    UNION ALL
    SELECT 'trans', 1, * FROM trans_lines
), split AS (
    SELECT *,
           regexp_extract_all(',' || line_text, ',("[^"]*"|[^,]*)', 1)
               .list_transform(lambda field: nullif(trim(field, '"'), '')) AS fields
    FROM lines
    WHERE NOT regexp_full_match(line_text, ' *')
    QUALIFY line_no > min(line_no) OVER (PARTITION BY log_name, file_name)
), checked AS (
    SELECT log_name,
           file_name,
           line_no,
           fields[1] AS user_id,
           fields[2] AS session_id,
           try_cast(regexp_extract(fields[3], '^[+-]?[0-9]+$') AS INT)::BIGINT AS event_time,
           fields[4] AS detail,
           coalesce(length(user_id) <= 50 AND length(session_id) <= 50 AND event_time IS NOT NULL
                    AND length(detail) <= detail_limit, false) AS is_valid
    FROM split
), files AS (
    SELECT log_name,
           file_name,
           DATE '1970-01-01' + floor(epoch_us(min(delivered_at)) / 86400e6)::INT AS due_date
    FROM lines
    GROUP BY log_name, file_name
), runs AS (
    SELECT DISTINCT due_date AS run_date FROM files
), staged AS (
    SELECT *
    FROM checked JOIN files USING (log_name, file_name) JOIN runs ON due_date <= run_date
    WHERE is_valid
), picked AS (
    SELECT run_date, user_id
    FROM staged AS v JOIN staged AS t USING (run_date, user_id, session_id)
    WHERE v.log_name = 'views' AND t.log_name = 'trans'
    QUALIFY rank() OVER (
        PARTITION BY run_date, user_id, session_id ORDER BY t.event_time - v.event_time
    ) = 1
), purchases AS (
    SELECT run_date, count(*) AS credits, count(DISTINCT user_id) AS users FROM picked GROUP BY ALL
)
SELECT run_date,
       count(*) FILTER (log_name = 'views' AND due_date = run_date) AS views_loaded,
       count(*) FILTER (log_name = 'trans' AND due_date = run_date) AS trans_loaded,
       count(*) FILTER (log_name = 'views') AS total_hits,
       count(DISTINCT (user_id, session_id, detail)) FILTER (log_name = 'views') AS total_visits,
       coalesce(credits, 0) AS total_credits,
       coalesce(users, 0) AS buyers
FROM runs LEFT JOIN staged USING (run_date) LEFT JOIN purchases USING (run_date)
GROUP BY run_date, credits, users
