SELECT count(*) AS total_conversion FROM run_journeys WHERE run = 'share' AND converted
