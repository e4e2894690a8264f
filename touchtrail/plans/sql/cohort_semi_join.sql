SELECT clientid, hittimestamp, coalesce(goal, -1) AS goal, src
FROM run_hits WHERE run = 'lookback' AND clientid IS NOT NULL
QUALIFY bool_or(qualifies) OVER (PARTITION BY clientid)
