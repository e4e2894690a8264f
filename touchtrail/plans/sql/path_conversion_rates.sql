SELECT projectid, user_path, count(*) FILTER (converted) AS conversions,
    count(*) FILTER (NOT converted AND ever) AS open_after_conversion,
    count(*) FILTER (NOT ever) AS never_converted, conversions / count(*) AS conversion_rate
FROM (SELECT *, bool_or(converted) OVER (PARTITION BY projectid, clientid) AS ever FROM journeys)
GROUP BY projectid, user_path
