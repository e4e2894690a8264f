WITH goal_touches AS (
    SELECT valued.*, clientid, hittimestamp, channel,
        coalesce(usable.goal, -1) = valued.goal AS converts
    FROM usable JOIN project_goals valued USING (projectid)
    WHERE value_cents > 0 AND valued.goal <> -1 AND coalesce(usable.goal, -1) IN (-1, valued.goal)
),
cut AS (
    SELECT *, count(*) FILTER (converts) OVER (
        PARTITION BY projectid, goal, clientid ORDER BY hittimestamp, converts, channel
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS piece
    FROM goal_touches
),
credited AS (
    SELECT *, 1 / count(*) OVER journey AS earned FROM cut
    WINDOW journey AS (PARTITION BY projectid, goal, clientid, piece)
    QUALIFY bool_or(converts) OVER journey
)
SELECT projectid, goal, channel, goal_name, fsum(earned) AS credit,
    credit * value_cents AS credited_cents
FROM credited GROUP BY projectid, goal, channel, goal_name, value_cents
