SELECT clientid, user_path, timeline FROM run_journeys WHERE run = 'lookback' AND converted
