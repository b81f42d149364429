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
)
SELECT log_name, user_id, session_id, event_time, detail, now() AS created_on
FROM checked
WHERE is_valid
