SELECT * EXCLUDE (run) FROM run_frequencies WHERE run = 'lookback'
