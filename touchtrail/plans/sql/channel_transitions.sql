SELECT projectid, from_channel, to_kind, to_channel, count(*) AS moves,
    moves / sum(moves) OVER (PARTITION BY projectid, from_channel) AS probability
FROM (
    SELECT projectid, previous_channel AS from_channel, 'channel' AS to_kind, channel AS to_channel
    FROM steps
    UNION ALL
    SELECT projectid, channel, if(converted, 'conversion', 'drop'), NULL
    FROM steps WHERE step = length)
GROUP BY 1, 2, 3, 4
