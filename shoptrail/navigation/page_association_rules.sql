WITH total AS (
    SELECT count(DISTINCT (user_id, session_id)) AS n FROM staged_views
), visits AS (
    SELECT * FROM (SELECT DISTINCT user_id, session_id, page FROM staged_views)
    QUALIFY count(*) OVER (PARTITION BY page) * 100 >= (SELECT n FROM total)
), occurrences AS (
    SELECT [page] AS pages FROM visits
    UNION ALL
    SELECT [a.page, b.page]
    FROM visits AS a JOIN visits AS b USING (user_id, session_id)
    WHERE a.page < b.page
    UNION ALL
    SELECT [a.page, b.page, c.page]
    FROM visits AS a
    JOIN visits AS b USING (user_id, session_id)
    JOIN visits AS c USING (user_id, session_id)
    WHERE a.page < b.page AND b.page < c.page
), frequent AS (
    SELECT pages, count(*) AS sessions
    FROM occurrences
    GROUP BY pages
    HAVING count(*) * 100 >= (SELECT n FROM total)
), rules AS (
    SELECT list_filter(pages, lambda page: page <> consequent) AS antecedent, consequent, sessions
    FROM (SELECT *, unnest(pages) AS consequent FROM frequent WHERE len(pages) > 1)
)
SELECT antecedent,
       consequent,
       rules.sessions AS session_count,
       rules.sessions / given.sessions AS confidence,
       confidence / (implied.sessions / (SELECT n FROM total)) AS lift
FROM rules
JOIN frequent AS given ON given.pages = antecedent
JOIN frequent AS implied ON implied.pages = [consequent]
