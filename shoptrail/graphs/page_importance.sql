WITH RECURSIVE moves AS (
    SELECT page AS from_page,
           lead(page) OVER (PARTITION BY user_id, session_id ORDER BY timestamp_page, page)
               AS to_page
    FROM staged_views
), links AS MATERIALIZED (
    SELECT from_page, to_page, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
    FROM moves
    WHERE from_page <> to_page
    GROUP BY from_page, to_page
), pages AS MATERIALIZED (
    SELECT page, count(*) OVER () AS n FROM staged_views GROUP BY page
), scores AS (
    SELECT 0 AS iteration, page, n, 1 / n AS importance FROM pages
    UNION ALL
    SELECT iteration + 1,
           page,
           n,
           0.15::DOUBLE / n + 0.85::DOUBLE * (
               coalesce(received, 0)
               + sum(if(page IN (SELECT from_page FROM links), 0, importance)) OVER () / n
           )
    FROM scores
    LEFT JOIN (
        SELECT to_page, sum(importance * share) AS received
        FROM scores JOIN links ON page = from_page
        GROUP BY to_page
    ) ON page = to_page
    WHERE iteration < 20
)
SELECT page, importance FROM scores WHERE iteration = 20
