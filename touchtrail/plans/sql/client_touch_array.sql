SELECT clientid, journey_no, labels, times FROM run_journeys WHERE run = 'lookback'
