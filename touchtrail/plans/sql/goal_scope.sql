SELECT clientid, hittimestamp, coalesce(goal, -1) AS goal FROM run_hits WHERE run = 'lookback'
