WITH cut AS (
    SELECT *, count(*) FILTER (is_conversion) OVER (
        PARTITION BY projectid, clientid ORDER BY hittimestamp, is_conversion, channel
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS piece
    FROM usable
    WHERE source_table = 'hits_current' AND day >= DATE '2019-10-01'
        AND coalesce(goal, -1) IN (5, -1)
    QUALIFY bool_or(is_conversion) OVER (PARTITION BY projectid, clientid)
),
paths AS (
    SELECT projectid, bool_or(is_conversion) AS converted,
        string_agg(channel, '=>' ORDER BY hittimestamp, is_conversion, channel) AS user_path
    FROM cut GROUP BY projectid, clientid, piece
)
SELECT projectid, user_path, nullif(count(*) FILTER (converted), 0) AS successes,
    nullif(count(*) FILTER (NOT converted), 0) AS failures,
    successes / sum(successes) OVER (PARTITION BY projectid) AS share
FROM paths GROUP BY projectid, user_path
