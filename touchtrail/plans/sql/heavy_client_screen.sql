WITH spans AS (
    SELECT *, count(*) OVER (
        PARTITION BY projectid, clientid ORDER BY hittimestamp
        RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING) AS minute_hits
    FROM usable
),
clients AS (
    SELECT projectid, clientid, count(*) AS hits,
        count(*) / sum(count(*)) OVER (PARTITION BY projectid) AS hit_share,
        count(*) FILTER (is_conversion) AS conversions, count(DISTINCT channel) AS channels,
        count(DISTINCT day) AS active_days, max(minute_hits) AS peak_minute_hits
    FROM spans GROUP BY projectid, clientid
),
cutoffs AS (
    SELECT projectid, 3 * list(hits ORDER BY hits)[(99 * count(*) + 99) // 100] AS cutoff
    FROM clients GROUP BY projectid
)
SELECT clients.* FROM clients JOIN cutoffs USING (projectid) WHERE hits > cutoff
