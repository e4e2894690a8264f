SELECT DISTINCT clientid FROM run_hits WHERE run = 'lookback' AND qualifies AND clientid IS NOT NULL
