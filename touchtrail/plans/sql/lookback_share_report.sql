SELECT * EXCLUDE (run) FROM run_shares WHERE run = 'lookback'
