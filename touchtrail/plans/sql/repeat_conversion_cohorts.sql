WITH cohorts AS (
    SELECT projectid, clientid, arg_min(channel, place) AS first_channel,
        date_trunc('week', min(day) FILTER (is_conversion))::DATE AS cohort_week
    FROM touches GROUP BY ALL
)
SELECT projectid, cohort_week, first_channel, ((day - cohort_week) // 7)::INTEGER AS weeks_later,
    count(DISTINCT clientid) AS clients, count(*) AS conversions,
    clients / first(clients) OVER (
        PARTITION BY projectid, cohort_week, first_channel ORDER BY weeks_later) AS retention
FROM touches JOIN cohorts USING (projectid, clientid)
WHERE is_conversion GROUP BY 1, 2, 3, 4
