WITH split AS (
    SELECT *,
           regexp_extract_all(',' || line_text, ',("[^"]*"|[^,]*)', 1)
               .list_transform(lambda field: nullif(trim(field, '"'), '')) AS fields
    FROM view_lines
    WHERE NOT regexp_full_match(line_text, ' *')
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
)
SELECT file_name,
       fields[1] AS user_id,
       fields[2] AS session_id,
       try_cast(regexp_extract(fields[3], '^[+-]?[0-9]+$') AS INT) AS timestamp_page,
       fields[4] AS page
FROM split
