WITH counts AS (
    SELECT projectid, user_path,
        count(*) FILTER (end_ms < 1569888000000) AS september,
        count(*) FILTER (end_ms >= 1569888000000) AS october,
        sum(september) OVER (PARTITION BY projectid) AS all_september,
        sum(october) OVER (PARTITION BY projectid) AS all_october
    FROM journeys WHERE converted AND epoch_ms(end_ms) >= DATE '2019-09-01'
    GROUP BY projectid, user_path
)
SELECT projectid, user_path, september, october,
    september / nullif(all_september, 0) AS september_share,
    october / nullif(all_october, 0) AS october_share,
    CASE
        WHEN september = 0 THEN 'new'
        WHEN october = 0 THEN 'lost'
        WHEN october * all_september > september * all_october THEN 'up'
        WHEN october * all_september < september * all_october THEN 'down'
        ELSE 'flat'
    END AS trend
FROM counts
