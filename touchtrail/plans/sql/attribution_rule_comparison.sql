WITH earned AS (
    SELECT *, pow(0.5, (end_ms - hittimestamp) / 604800000) AS weight,
        weight / sum(weight) OVER journey AS decayed,
        1 / count(DISTINCT channel) OVER journey
            / count(*) OVER (PARTITION BY projectid, clientid, journey_no, channel) AS even_split
    FROM steps WHERE converted
    WINDOW journey AS (PARTITION BY projectid, clientid, journey_no)
)
SELECT projectid, channel, count(*) FILTER (step = 1) AS first_touch,
    count(*) FILTER (is_conversion) AS last_touch, fsum(1 / length) AS linear,
    fsum(CASE
        WHEN length <= 2 THEN 1 / length
        WHEN step IN (1, length) THEN 0.4
        ELSE 0.2::DOUBLE / (length - 2)
    END) AS position_based,
    fsum(decayed) AS time_decay, fsum(even_split) AS shapley,
    greatest(first_touch, last_touch, linear, position_based, time_decay, shapley)
        - least(first_touch, last_touch, linear, position_based, time_decay, shapley) AS spread
FROM earned GROUP BY projectid, channel
