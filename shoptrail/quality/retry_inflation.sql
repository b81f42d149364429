WITH staged AS (
    SELECT true AS is_view, user_id, session_id, timestamp_page::BIGINT AS event_time,
           page AS detail, created_on
    FROM staged_views
    UNION ALL
    SELECT false, user_id, session_id, timestamp_trans, transaction_kind, created_on
    FROM staged_trans
), contents AS (
    SELECT *, floor(epoch_us(created_on) / 86400e6) AS load_day, count(*) AS copies
    FROM staged
    GROUP BY ALL
), covered AS (
    SELECT is_view, a.created_on, b.created_on AS retried_on, sum(a.copies) AS row_count
    FROM contents AS a
    JOIN contents AS b USING (is_view, load_day, user_id, session_id, event_time, detail)
    WHERE b.created_on > a.created_on AND b.copies >= a.copies
    GROUP BY ALL
), superseded AS (
    SELECT is_view, created_on, count(*) AS row_count FROM staged GROUP BY ALL
    INTERSECT
    SELECT is_view, created_on, row_count FROM covered
), versions AS (
    SELECT false AS is_repaired, * FROM staged
    UNION ALL
    SELECT true, * FROM staged ANTI JOIN superseded USING (is_view, created_on)
), picked AS (
    SELECT is_repaired, v.detail
    FROM versions AS v JOIN versions AS t USING (is_repaired, user_id, session_id)
    WHERE v.is_view AND NOT t.is_view
    QUALIFY rank() OVER (
        PARTITION BY is_repaired, user_id, session_id ORDER BY t.event_time - v.event_time
    ) = 1
), figures AS (
    SELECT is_repaired,
           detail AS page,
           count(*) AS page_count,
           rank() OVER (PARTITION BY is_repaired ORDER BY count(*) DESC)::INT AS rank,
           coalesce(credit, 0) AS trans_per_page
    FROM versions
    LEFT JOIN (SELECT *, count(*) AS credit FROM picked GROUP BY ALL) USING (is_repaired, detail)
    WHERE is_view
    GROUP BY is_repaired, detail, credit
)
SELECT page,
       published.page_count,
       published.rank,
       published.trans_per_page,
       repaired.page_count AS repaired_page_count,
       repaired.rank AS repaired_rank,
       repaired.trans_per_page AS repaired_trans_per_page
FROM figures AS published JOIN figures AS repaired USING (page)
WHERE repaired.is_repaired AND NOT published.is_repaired
