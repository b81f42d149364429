WITH at_product AS (
    SELECT user_id, session_id, min(timestamp_page) AS reached
    FROM staged_views
    WHERE starts_with(page, '/p/')
    GROUP BY user_id, session_id
), at_cart AS (
    SELECT user_id, session_id, min(timestamp_page) AS reached
    FROM staged_views JOIN at_product USING (user_id, session_id)
    WHERE page = '/cart' AND timestamp_page >= at_product.reached
    GROUP BY user_id, session_id
), at_checkout AS (
    SELECT user_id, session_id, min(timestamp_page) AS reached
    FROM staged_views JOIN at_cart USING (user_id, session_id)
    WHERE page = '/checkout' AND timestamp_page >= at_cart.reached
    GROUP BY user_id, session_id
), at_purchase AS (
    SELECT DISTINCT user_id, session_id
    FROM staged_trans JOIN at_checkout USING (user_id, session_id)
    WHERE timestamp_trans >= reached
), steps AS (
    SELECT 1 AS step_no, 'product' AS step_name, count(*) AS session_count FROM at_product
    UNION ALL SELECT 2, 'cart', count(*) FROM at_cart
    UNION ALL SELECT 3, 'checkout', count(*) FROM at_checkout
    UNION ALL SELECT 4, 'purchase', count(*) FROM at_purchase
)
SELECT *,
       session_count / nullif(lag(session_count) OVER (ORDER BY step_no), 0) AS share_of_previous
FROM steps
