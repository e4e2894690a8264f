SELECT projectid, channel, count(*) FILTER (step = 1) AS first_touch,
    count(*) FILTER (is_conversion) AS last_touch,
    count(DISTINCT (clientid, journey_no)) FILTER (NOT is_conversion) AS assisted,
    assisted / nullif(last_touch, 0) AS assist_ratio
FROM steps WHERE converted GROUP BY projectid, channel
