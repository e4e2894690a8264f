SELECT projectid, channel, fsum(weight / total) AS credit
FROM (
    SELECT *, pow(0.5, (end_ms - hittimestamp) / 604800000) AS weight,
        sum(weight) OVER (PARTITION BY projectid, clientid, journey_no) AS total
    FROM steps WHERE converted)
GROUP BY ALL
