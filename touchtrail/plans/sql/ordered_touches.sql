SELECT clientid, position AS touch_no, hittimestamp, channel, mark AS "conversion"
FROM run_steps WHERE run = 'lookback'
