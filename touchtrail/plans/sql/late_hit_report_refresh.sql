WITH states AS (
    SELECT is_after, projectid, clientid, hittimestamp, channel,
        coalesce(goal = 5, false) AS is_conversion
    FROM labelled_rows
    JOIN (VALUES
        ('hits_history', false), ('hits_current', false),
        ('hits_history', true), ('merged_hits', true)) parts (source_table, is_after)
        USING (source_table)
    WHERE projectid IS NOT NULL AND clientid IS NOT NULL AND channel IS NOT NULL
        AND hittimestamp >= 1561939200000 AND hittimestamp < 1572566400000
        AND coalesce(goal, -1) IN (5, -1)
),
cut AS (
    SELECT *, count(*) FILTER (is_conversion) OVER (
        PARTITION BY is_after, projectid, clientid ORDER BY hittimestamp, is_conversion, channel
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS piece
    FROM states
),
paths AS (
    SELECT is_after, projectid,
        string_agg(channel, '=>' ORDER BY hittimestamp, is_conversion, channel) AS user_path
    FROM cut GROUP BY is_after, projectid, clientid, piece HAVING bool_or(is_conversion)
)
SELECT projectid, user_path,
    count(*) FILTER (NOT is_after) AS count_before, count(*) FILTER (is_after) AS count_after
FROM paths GROUP BY ALL HAVING count_before <> count_after
