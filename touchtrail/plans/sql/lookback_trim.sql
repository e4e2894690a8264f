SELECT clientid, unnest(times) AS hittimestamp, unnest(labels) AS channel_conv
FROM run_journeys WHERE run = 'lookback'
