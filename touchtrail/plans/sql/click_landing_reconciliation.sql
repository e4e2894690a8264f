WITH clicks AS (
    SELECT DISTINCT projectid, clientid, hittimestamp, channel, day FROM usable
    WHERE src = 'adriver' AND adr_typenum IS DISTINCT FROM '0' AND coalesce(goal, -1) = -1
),
arrived AS (
    SELECT *, (
        SELECT min(visit.hittimestamp) FROM usable visit
        WHERE visit.projectid = clicks.projectid AND visit.clientid = clicks.clientid
            AND visit.src IN ('ga', 'bq')
            AND visit.hittimestamp BETWEEN clicks.hittimestamp AND clicks.hittimestamp + 1800000
    ) AS arrival_ms
    FROM clicks
),
fates AS (
    SELECT *, arrival_ms IS NOT NULL AND row_number() OVER (
        PARTITION BY projectid, clientid, arrival_ms ORDER BY hittimestamp DESC, channel DESC
    ) = 1 AS has_landed
    FROM arrived
)
SELECT projectid, channel, day, count(*) AS clicks, count(*) FILTER (has_landed) AS landed,
    count(arrival_ms) - landed AS superseded, count(*) - count(arrival_ms) AS lost,
    landed / count(*) AS landing_rate,
    avg(arrival_ms - hittimestamp) FILTER (has_landed) AS mean_wait_ms
FROM fates GROUP BY projectid, channel, day
