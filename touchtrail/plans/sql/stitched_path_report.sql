WITH cut AS (
    SELECT *, coalesce(person_id, clientid) AS person, row_number() OVER earlier AS position,
        count(*) FILTER (is_conversion) OVER earlier AS piece
    FROM touches LEFT JOIN persons USING (projectid, clientid)
    WINDOW earlier AS (
        PARTITION BY projectid, coalesce(person_id, clientid)
        ORDER BY hittimestamp, is_conversion, channel, clientid
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
paths AS (
    SELECT projectid, string_agg(channel, '=>' ORDER BY position) AS user_path,
        count(DISTINCT clientid) AS cookies
    FROM cut GROUP BY projectid, person, piece HAVING bool_or(is_conversion)
)
SELECT projectid, user_path, count(*) AS conversions, count(*) FILTER (cookies > 1) AS cross_cookie
FROM paths GROUP BY ALL
