SELECT clientid, channel || '::_' || mark AS channel_conv, hittimestamp
FROM run_hits WHERE run = 'lookback' AND clientid IS NOT NULL AND channel IS NOT NULL
