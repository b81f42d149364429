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
    SELECT *,
           try_cast(regexp_extract(fields[3], '^[+-]?[0-9]+$') AS INT) AS given_time,
           coalesce(length(fields[1]) <= 50 AND length(fields[2]) <= 50, false) AS ids_fit,
           coalesce(length(fields[4]) <= detail_limit, false) AS detail_fits
    FROM split
), mended AS (
    SELECT *,
           regexp_replace(trim(fields[3], ' '), '\.[0-9]+$', '') AS whole,
           if(regexp_full_match(whole, '[0-9]{13}'), whole[:10], whole) AS seconds,
           coalesce(given_time, try_cast(regexp_extract(seconds, '^[+-]?[0-9]+$') AS INT)) AS new_time,
           CASE WHEN detail_fits THEN fields[4]
                WHEN log_name = 'views' THEN split_part(fields[4], '?', 1)
                ELSE trim(fields[4], ' ') END AS new_detail
    FROM checked
    WHERE NOT (ids_fit AND detail_fits AND given_time IS NOT NULL)
)
SELECT log_name,
       file_name,
       line_text,
       coalesce(ids_fit AND new_time IS NOT NULL AND length(new_detail) BETWEEN 1 AND detail_limit,
                false) AS recovered,
       if(recovered, fields[1], NULL) AS user_id,
       if(recovered, fields[2], NULL) AS session_id,
       if(recovered, new_time, NULL)::BIGINT AS event_time,
       if(recovered, new_detail, NULL) AS detail
FROM mended
