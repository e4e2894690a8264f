SELECT paths, "true", "false" FROM run_shares WHERE run = 'share'
