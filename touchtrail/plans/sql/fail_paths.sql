SELECT clientid, journey_no, user_path FROM run_journeys WHERE run = 'lookback' AND NOT converted
