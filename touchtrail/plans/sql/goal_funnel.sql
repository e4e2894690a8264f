WITH RECURSIVE goals AS (
    SELECT *, dense_rank() OVER (PARTITION BY projectid ORDER BY funnel_step) AS level
    FROM project_goals WHERE funnel_step IS NOT NULL
),
goal_hits AS MATERIALIZED (
    SELECT projectid, clientid, level, hittimestamp FROM usable JOIN goals USING (projectid, goal)
),
reached AS (
    SELECT projectid, clientid, level, min(hittimestamp) AS reached_ms, NULL::BIGINT AS wait_ms
    FROM goal_hits WHERE level = 1 GROUP BY 1, 2, 3
    UNION ALL
    SELECT projectid, clientid, later.level, min(hittimestamp), min(hittimestamp - reached_ms)
    FROM reached JOIN goal_hits later USING (projectid, clientid)
    WHERE later.level = reached.level + 1 AND hittimestamp >= reached_ms GROUP BY 1, 2, 3
)
SELECT projectid, funnel_step, count(clientid) AS clients,
    clients / nullif(lag(clients) OVER (PARTITION BY projectid ORDER BY funnel_step), 0)
        AS step_rate,
    avg(wait_ms) AS mean_wait_ms
FROM (SELECT DISTINCT projectid, funnel_step, level FROM goals)
LEFT JOIN reached USING (projectid, level)
GROUP BY projectid, funnel_step
