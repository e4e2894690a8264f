SELECT *,
    product(1 - conversions / at_risk) OVER (PARTITION BY projectid ORDER BY lag_days) AS survival
FROM (
    SELECT projectid,
        ((if(converted, end_ms, 1572566400000) - start_ms) // 86400000)::INTEGER AS lag_days,
        count(*) FILTER (converted) AS conversions, count(*) FILTER (NOT converted) AS censored,
        (sum(count(*)) OVER (PARTITION BY projectid ORDER BY lag_days DESC))::BIGINT AS at_risk
    FROM journeys GROUP BY 1, 2)
