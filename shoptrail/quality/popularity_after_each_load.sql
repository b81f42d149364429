WITH dated AS (
    SELECT page, DATE '1970-01-01' + floor(epoch_us(created_on) / 86400e6)::INT AS loaded_on
    FROM staged_views
), standings AS (
    SELECT load_date,
           page,
           count(*) AS page_count,
           count(*) FILTER (loaded_on = load_date) AS added_views,
           rank() OVER (PARTITION BY load_date ORDER BY count(*) DESC)::INT AS rank
    FROM (SELECT DISTINCT loaded_on AS load_date FROM dated)
    JOIN dated ON loaded_on <= load_date
    GROUP BY load_date, page
)
SELECT *, lag(rank) OVER (PARTITION BY page ORDER BY load_date) AS previous_rank
FROM standings
