SELECT clientid, channel || '::_' || mark AS label, hittimestamp AS ts
FROM run_hits WHERE run = 'lookback' AND clientid IS NOT NULL AND channel IS NOT NULL
