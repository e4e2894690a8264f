SELECT projectid, touches, count(*) FILTER (converted) AS conversions,
    count(*) FILTER (NOT converted) AS open_journeys, conversions / count(*) AS conversion_rate,
    sum(conversions) OVER (PARTITION BY projectid ORDER BY touches)
        / nullif(sum(conversions) OVER (PARTITION BY projectid), 0) AS cumulative_share,
    list_sort(list(end_ms - start_ms) FILTER (converted))[(conversions + 1) // 2] AS median_lag_ms
FROM journeys GROUP BY projectid, touches
