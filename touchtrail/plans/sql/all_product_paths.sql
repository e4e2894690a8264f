WITH cut AS (
    SELECT *, count(*) FILTER (is_conversion) OVER (
        PARTITION BY projectid, clientid, ga_location ORDER BY place
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS piece
    FROM touches WHERE ga_location NOT IN ('', 'null')
),
paths AS (
    SELECT projectid, ga_location AS product, string_agg(channel, '=>' ORDER BY place) AS user_path
    FROM cut GROUP BY projectid, clientid, ga_location, piece HAVING bool_or(is_conversion)
)
SELECT projectid, product, user_path, count(*) AS conversions,
    conversions / sum(conversions) OVER (PARTITION BY projectid, product) AS share
FROM paths GROUP BY projectid, product, user_path
