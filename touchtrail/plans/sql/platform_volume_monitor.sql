WITH alike AS (
    SELECT projectid, src, day, greatest(
        count(*) FILTER (source_table = 'hits_history'),
        count(*) FILTER (source_table = 'hits_current')) AS copies
    FROM usable
    GROUP BY projectid, clientid, hittimestamp, ga_sourcemedium, utm_source, utm_medium,
        adr_typenum, adr_profile, ga_location, goal, src, day
),
seen AS (SELECT projectid, src, day, sum(copies)::BIGINT AS hits FROM alike GROUP BY ALL),
calendar AS (
    SELECT projectid, src, unnest(range(min(day), DATE '2019-11-01', INTERVAL 1 DAY))::DATE AS day
    FROM seen GROUP BY projectid, src
),
days AS (
    SELECT projectid, src, day, coalesce(hits, 0) AS hits
    FROM calendar LEFT JOIN seen USING (projectid, src, day)
)
SELECT today.*, avg(earlier.hits) AS usual_hits,
    coalesce(usual_hits >= 50 AND today.hits < usual_hits / 2, false) AS is_drop
FROM days today
LEFT JOIN days earlier ON earlier.projectid = today.projectid AND earlier.src = today.src
    AND today.day - earlier.day IN (7, 14, 21, 28)
GROUP BY 1, 2, 3, 4
