WITH reports AS (
    SELECT projectid, clientid, hittimestamp, day, src, count(*) AS copies
    FROM usable WHERE is_conversion GROUP BY ALL
),
marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM reports other
        WHERE other.projectid = own.projectid AND other.clientid = own.clientid
            AND other.src <> own.src
            AND own.hittimestamp - other.hittimestamp BETWEEN 0 AND 5000
            AND (other.hittimestamp < own.hittimestamp OR other.src < own.src)) AS is_echo
    FROM reports own
)
SELECT projectid, day, sum(copies)::BIGINT AS conversions, conversions - count(*) AS repeats,
    count(*) FILTER (is_echo) AS echoes, conversions - repeats - echoes AS net_conversions
FROM marked GROUP BY projectid, day
