SELECT projectid, clientid, hittimestamp, goal, src, channel,
    coalesce(projectid IS NOT NULL AND clientid IS NOT NULL AND channel IS NOT NULL
        AND hittimestamp >= 1561939200000 AND hittimestamp < 1572566400000, false) AS usable
FROM labelled
