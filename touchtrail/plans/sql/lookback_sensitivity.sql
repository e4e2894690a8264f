SELECT projectid, lookback_days, first_channel, count(*) AS conversions,
    count(*) FILTER (kept < length) AS shortened, sum(kept)::BIGINT AS touches
FROM (
    SELECT projectid, lookback_days, length, arg_min(channel, step) AS first_channel,
        count(*) AS kept
    FROM (SELECT *, unnest([1, 7, 30, 90]) AS lookback_days FROM steps WHERE converted)
    WHERE end_ms - hittimestamp <= lookback_days::BIGINT * 86400000
    GROUP BY projectid, clientid, journey_no, lookback_days, length)
GROUP BY ALL
