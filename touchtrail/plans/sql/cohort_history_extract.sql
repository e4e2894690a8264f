WITH considered AS (SELECT * FROM hits WHERE projectid = 2 AND src IN ('adriver', 'bq'))
SELECT * FROM considered
WHERE clientid IN (
    SELECT clientid FROM considered
    WHERE goal = 5 AND hittimestamp >= 1569888000000 AND hittimestamp < 1572566400000)
