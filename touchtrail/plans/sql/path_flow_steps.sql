SELECT projectid, length - step AS steps_left, previous_channel AS from_channel,
    channel AS to_channel, count(*) AS journeys
FROM steps WHERE converted GROUP BY ALL
