SELECT projectid, strftime(epoch_ms(end_ms), '%Y-%m') AS month, user_path,
    count(*) AS conversions, count(DISTINCT clientid) AS clients,
    conversions / sum(conversions) OVER (PARTITION BY projectid, month) AS share
FROM journeys WHERE converted GROUP BY 1, 2, 3
