SELECT clientid, count(*) FILTER (in_window) AS conversions,
    min(hittimestamp) FILTER (in_window) AS first_ms,
    max(hittimestamp) FILTER (in_window) AS last_ms, bool_or(NOT in_window) AS converted_before
FROM (SELECT *, hittimestamp >= 1569888000000 AS in_window FROM hits)
WHERE projectid = 2 AND src IN ('adriver', 'bq') AND goal = 5 AND clientid IS NOT NULL
    AND hittimestamp >= 1561939200000 AND hittimestamp < 1572566400000
GROUP BY clientid HAVING conversions > 0
