WITH pauses AS (
    SELECT *, hittimestamp - lag(hittimestamp) OVER (
        PARTITION BY projectid, clientid ORDER BY hittimestamp) AS pause_ms
    FROM usable WHERE src IN ('ga', 'bq')
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (pause_ms > 1800000) OVER (
        PARTITION BY projectid, clientid ORDER BY hittimestamp) AS session_no
    FROM pauses
)
SELECT projectid, clientid, session_no, min(hittimestamp) AS start_ms, max(hittimestamp) AS end_ms,
    count(*) AS hits, count(*) FILTER (is_conversion) AS conversions,
    first(channel ORDER BY hittimestamp, channel) AS entry_channel
FROM numbered GROUP BY ALL
