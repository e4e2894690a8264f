WITH cut AS (
    SELECT *, nullif(nullif(ga_location, ''), 'null') AS touched_product,
        count(*) FILTER (is_conversion) OVER (
            PARTITION BY projectid, clientid
            ORDER BY hittimestamp, is_conversion, channel, touched_product NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS piece
    FROM touches
),
earned AS (
    SELECT *, max(touched_product) FILTER (is_conversion) OVER journey AS sold_product,
        1 / count(*) OVER journey AS part
    FROM cut
    WINDOW journey AS (PARTITION BY projectid, clientid, piece)
    QUALIFY bool_or(is_conversion) OVER journey
)
SELECT projectid, sold_product, touched_product, fsum(part) AS credit,
    credit / sum(credit) OVER (PARTITION BY projectid, sold_product) AS share
FROM earned GROUP BY 1, 2, 3
