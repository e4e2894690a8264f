SELECT clientid, journey_no, marked_times AS seq FROM run_journeys WHERE run = 'lookback'
