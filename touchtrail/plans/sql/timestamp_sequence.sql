SELECT clientid, journey_no, times::VARCHAR[] AS seq FROM run_journeys WHERE run = 'lookback'
