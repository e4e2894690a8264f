SELECT clientid, times[-1] AS conversion_ms, generate_subscripts(times, 1) AS step,
    unnest(string_split(user_path, '=>')) AS channel, unnest(times) AS hittimestamp
FROM run_journeys
WHERE run = 'lookback' AND converted AND len(string_split(user_path, '=>')) = len(times)
