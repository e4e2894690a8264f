SELECT clientid, channel, mark AS "conversion", hittimestamp
FROM run_hits WHERE run = 'lookback' AND clientid IS NOT NULL AND channel IS NOT NULL
