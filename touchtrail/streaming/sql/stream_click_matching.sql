WITH sales AS (
    SELECT DISTINCT projectid, clientid, hittimestamp AS conversion_ms
    FROM usable WHERE source_table = 'hits_current' AND src IN ('ga', 'bq') AND goal = 5
),
clicks AS (
    SELECT DISTINCT projectid, clientid, hittimestamp, channel
    FROM usable WHERE source_table = 'hits_current' AND src = 'adriver'
        AND adr_typenum IS DISTINCT FROM '0' AND coalesce(goal, -1) = -1
)
SELECT sales.*, count(channel) AS matched_clicks, max(hittimestamp) AS click_ms,
    last(channel ORDER BY hittimestamp, channel) AS click_channel
FROM sales LEFT JOIN clicks
    ON clicks.projectid = sales.projectid AND clicks.clientid = sales.clientid
    AND hittimestamp BETWEEN conversion_ms - 604800000 AND conversion_ms
GROUP BY ALL
