SELECT projectid, src, channel, month, count(*) AS touches,
    count(*) FILTER (is_conversion) AS conversions, count(DISTINCT clientid) AS clients,
    count(DISTINCT clientid) FILTER (is_conversion) AS converters
FROM (SELECT *, strftime(day, '%Y-%m') AS month FROM touches)
GROUP BY projectid, ROLLUP (src, channel), ROLLUP (month)
