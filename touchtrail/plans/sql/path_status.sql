SELECT converted AS status, user_path AS paths FROM run_journeys WHERE run = 'share'
