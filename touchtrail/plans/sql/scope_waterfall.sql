WITH s2 AS (
    SELECT * FROM labelled WHERE hittimestamp >= 1561939200000 AND hittimestamp < 1572566400000),
s3 AS (SELECT * FROM s2 WHERE projectid = 2),
s4 AS (SELECT * FROM s3 WHERE src IN ('adriver', 'bq')),
s5 AS (SELECT * FROM s4 WHERE coalesce(goal, -1) IN (5, -1)),
s6 AS (SELECT * FROM s5 WHERE clientid IS NOT NULL AND channel IS NOT NULL),
s7 AS (
    SELECT * FROM s6
    WHERE clientid IN (SELECT clientid FROM s6 WHERE goal = 5 AND hittimestamp >= 1569888000000)),
s8 AS (
    SELECT * FROM s7
    QUALIFY hittimestamp > coalesce(max(hittimestamp)
        FILTER (goal = 5 AND hittimestamp < 1569888000000) OVER (PARTITION BY clientid), 0)),
s9 AS (
    SELECT * FROM s8
    QUALIFY hittimestamp <= max(hittimestamp) FILTER (goal = 5) OVER (PARTITION BY clientid))
SELECT 1 AS stage_no, 'read' AS stage, count(*) AS hits, count(DISTINCT clientid) AS clients
FROM labelled
UNION ALL SELECT 2, 'window', count(*), count(DISTINCT clientid) FROM s2
UNION ALL SELECT 3, 'project', count(*), count(DISTINCT clientid) FROM s3
UNION ALL SELECT 4, 'platform', count(*), count(DISTINCT clientid) FROM s4
UNION ALL SELECT 5, 'goal', count(*), count(DISTINCT clientid) FROM s5
UNION ALL SELECT 6, 'valid', count(*), count(DISTINCT clientid) FROM s6
UNION ALL SELECT 7, 'cohort', count(*), count(DISTINCT clientid) FROM s7
UNION ALL SELECT 8, 'trim', count(*), count(DISTINCT clientid) FROM s8
UNION ALL SELECT 9, 'paths', count(*), count(DISTINCT clientid) FROM s9
