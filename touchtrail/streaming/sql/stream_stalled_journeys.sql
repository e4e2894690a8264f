WITH cut AS (
    SELECT *, row_number() OVER earlier AS position, lead(hittimestamp) OVER earlier AS next_ms,
        count(*) FILTER (is_conversion) OVER earlier AS piece
    FROM usable WHERE source_table = 'hits_current' AND coalesce(goal, -1) IN (5, -1)
    WINDOW earlier AS (
        PARTITION BY projectid, clientid ORDER BY hittimestamp, is_conversion, channel
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT projectid, clientid, hittimestamp + 604800000 AS due_ms, channel,
    row_number() OVER (PARTITION BY projectid, clientid, piece ORDER BY position) AS touches
FROM cut
QUALIFY NOT is_conversion AND due_ms < 1572566400000 AND coalesce(next_ms > due_ms, true)
