SELECT projectid, channel, hittimestamp // 3600000 * 3600000 AS hour_ms, count(*) AS hits,
    count(*) FILTER (goal = 5) AS conversions, count(*) FILTER (goal NOT IN (5, -1)) AS other_goals
FROM usable WHERE source_table = 'hits_current' GROUP BY ALL
