WITH RECURSIVE buying AS (
    SELECT user_id, session_id, min(timestamp_trans) AS bought_at FROM staged_trans GROUP BY ALL
), paths AS MATERIALIZED (
    SELECT page,
           lead(page) OVER in_order AS next_page,
           bought_at IS NOT NULL AS bought
    FROM staged_views LEFT JOIN buying USING (user_id, session_id)
    WHERE bought_at IS NULL OR timestamp_page <= bought_at
    WINDOW in_order AS (PARTITION BY user_id, session_id ORDER BY timestamp_page, page)
), outcomes AS MATERIALIZED (
    SELECT page, next_page, (next_page IS NULL AND bought)::DOUBLE AS buys, count(*) AS n
    FROM paths
    GROUP BY ALL
), chances AS (
    SELECT 0 AS moves, page, 0::DOUBLE AS chance FROM paths GROUP BY page
    UNION ALL
    SELECT here.moves + 1, here.page, sum(n * coalesce(there.chance, buys)) / sum(n)
    FROM chances AS here
    JOIN outcomes USING (page)
    LEFT JOIN chances AS there ON there.page = next_page
    WHERE here.moves < 25
    GROUP BY here.moves, here.page
)
SELECT page, count(*) AS path_views, chance AS purchase_probability
FROM chances JOIN paths USING (page)
WHERE moves = 25
GROUP BY page, chance
