WITH addresses AS (
    SELECT page,
           string_split(nfc_normalize(lower(trim(split_part(page, '?', 1), ' '))), '/')
               .list_filter(lambda piece: piece <> '') AS pieces
    FROM (SELECT DISTINCT page FROM staged_views)
), sections AS (
    SELECT page, '/' || coalesce(array_to_string(pieces[:depth], '/'), '') AS section, depth
    FROM (SELECT *, unnest(range(len(pieces) + 1))::INT AS depth FROM addresses)
), picked AS (
    SELECT page
    FROM staged_views JOIN staged_trans USING (user_id, session_id)
    QUALIFY rank() OVER (
        PARTITION BY user_id, session_id ORDER BY timestamp_trans::BIGINT - timestamp_page
    ) = 1
), credited AS (
    SELECT section, count(*) AS credits FROM picked JOIN sections USING (page) GROUP BY section
)
SELECT section,
       depth,
       count(DISTINCT page) AS distinct_pages,
       count(*) AS page_count,
       count(DISTINCT (user_id, session_id)) AS session_count,
       count(DISTINCT user_id) AS user_count,
       coalesce(credits, 0) AS trans_per_page
FROM staged_views JOIN sections USING (page) LEFT JOIN credited USING (section)
GROUP BY section, depth, credits
