WITH total AS (
    SELECT count(DISTINCT (user_id, session_id)) AS n FROM staged_views
), spans AS (
    SELECT user_id, session_id, page, min(timestamp_page) AS since, max(timestamp_page) AS until
    FROM staged_views
    GROUP BY user_id, session_id, page
    QUALIFY count(*) OVER (PARTITION BY page) * 100 >= (SELECT n FROM total)
), beginnings AS (
    -- The earliest time at which a session has completed a sequence of two pages.
    SELECT user_id, session_id, [a.page, b.page] AS pages, min(timestamp_page) AS completed
    FROM spans AS a JOIN staged_views AS b USING (user_id, session_id)
    WHERE timestamp_page > since AND b.page IN (SELECT page FROM spans)
    GROUP BY ALL
), occurrences AS (
    SELECT pages AS page_sequence FROM beginnings
    UNION ALL
    SELECT list_append(pages, page)
    FROM beginnings JOIN spans USING (user_id, session_id)
    WHERE until > completed
)
SELECT page_sequence, count(*) AS session_count, count(*) / (SELECT n FROM total) AS support
FROM occurrences
GROUP BY page_sequence
HAVING count(*) * 100 >= (SELECT n FROM total)
