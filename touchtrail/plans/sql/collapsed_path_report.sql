SELECT projectid, collapsed_path, count(*) FILTER (converted) AS conversions,
    count(*) FILTER (NOT converted) AS open_journeys, sum(length)::BIGINT AS touches
FROM (
    SELECT projectid, converted, length, string_agg(channel, '=>' ORDER BY step) AS collapsed_path
    FROM steps WHERE channel IS DISTINCT FROM previous_channel
    GROUP BY projectid, clientid, journey_no, converted, length)
GROUP BY ALL
