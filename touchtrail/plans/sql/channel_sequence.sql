SELECT clientid, journey_no, labels AS seq FROM run_journeys WHERE run = 'lookback'
