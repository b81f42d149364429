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
), all_views AS (
    SELECT user_id, session_id, timestamp_page, page FROM staged_views
    UNION ALL
    SELECT user_id, session_id, event_time, detail FROM checked
    WHERE is_valid AND log_name = 'views'
), all_trans AS (
    SELECT user_id, session_id, timestamp_trans FROM staged_trans
    UNION ALL
    SELECT user_id, session_id, event_time FROM checked WHERE is_valid AND log_name = 'trans'
), pairs AS (
    SELECT user_id,
           page,
           timestamp_trans::BIGINT - timestamp_page AS delta,
           delta = min(delta) OVER (PARTITION BY user_id, session_id) AS is_smallest,
           delta = max(delta) OVER (PARTITION BY user_id, session_id) AS is_largest
    FROM all_views JOIN all_trans USING (user_id, session_id)
), results AS (
    SELECT 'page_hits' AS result_table,
           page AS subject,
           count(*)::DOUBLE AS measure,
           rank() OVER (ORDER BY count(*) DESC)::INT AS rank
    FROM all_views GROUP BY page
    UNION ALL
    SELECT 'page_users', page, count(DISTINCT (user_id, session_id)), NULL
    FROM all_views GROUP BY page
    UNION ALL
    SELECT 'page_trans', page, count(*), NULL
    FROM pairs WHERE is_smallest GROUP BY page
    UNION ALL
    SELECT 'user_purchasing_time', user_id,
        (sign(sum(delta)) * ((abs(sum(delta)) * 200 + count(*)) // (2 * count(*))))::BIGINT / 100,
        NULL
    FROM pairs WHERE is_largest GROUP BY user_id
)
SELECT *, now() AS created_on FROM results
