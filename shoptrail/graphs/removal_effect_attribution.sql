WITH RECURSIVE buying AS (
    SELECT user_id, session_id, min(timestamp_trans) AS bought_at FROM staged_trans GROUP BY ALL
), paths AS MATERIALIZED (
    SELECT page,
           lead(page) OVER in_order AS next_page,
           row_number() OVER in_order = 1 AS is_start,
           bought_at IS NOT NULL AS bought
    FROM staged_views LEFT JOIN buying USING (user_id, session_id)
    WHERE bought_at IS NULL OR timestamp_page <= bought_at
    WINDOW in_order AS (PARTITION BY user_id, session_id ORDER BY timestamp_page, page)
), outcomes AS MATERIALIZED (
    SELECT page, next_page, (next_page IS NULL AND bought)::DOUBLE AS buys, count(*) AS n
    FROM paths
    GROUP BY ALL
), scenarios AS (
    (SELECT page AS closed FROM paths GROUP BY page ORDER BY count(*) DESC, page LIMIT 10)
    UNION ALL
    SELECT NULL
), chances AS (
    SELECT 0 AS moves, unnest((SELECT list(closed) FROM scenarios)) AS closed, page,
           0::DOUBLE AS chance
    FROM (SELECT DISTINCT page FROM paths)
    UNION ALL
    SELECT here.moves + 1, here.closed, here.page,
           if(here.page = here.closed, 0, sum(n * coalesce(there.chance, buys)) / sum(n))
    FROM chances AS here
    JOIN outcomes USING (page)
    LEFT JOIN chances AS there
        ON there.page = next_page AND there.closed IS NOT DISTINCT FROM here.closed
    WHERE here.moves < 25
    GROUP BY here.moves, here.closed, here.page
), rates AS (
    SELECT closed, favg(chance) AS rate
    FROM chances JOIN paths USING (page)
    WHERE moves = 25 AND is_start
    GROUP BY closed
)
SELECT closed AS page,
       (SELECT rate FROM rates WHERE closed IS NULL) AS base_rate,
       rate AS rate_without,
       1 - rate / nullif((SELECT rate FROM rates WHERE closed IS NULL), 0) AS removal_effect
FROM rates
WHERE closed IS NOT NULL
