WITH volumes AS (SELECT projectid, clientid, count(*) AS hits FROM usable GROUP BY ALL),
cutoffs AS (
    SELECT projectid, 3 * list(hits ORDER BY hits)[(99 * count(*) + 99) // 100] AS cutoff
    FROM volumes GROUP BY projectid
)
SELECT projectid, user_path, count(*) AS conversions, count(DISTINCT clientid) AS clients,
    conversions / sum(conversions) OVER (PARTITION BY projectid) AS share
FROM journeys JOIN volumes USING (projectid, clientid) JOIN cutoffs USING (projectid)
WHERE converted AND hits <= cutoff
GROUP BY projectid, user_path
