WITH everything AS (
    SELECT * FROM labelled
    UNION ALL
    SELECT labelled_rows.* FROM labelled_rows JOIN hit_deliveries USING (line_id)
),
cut AS (
    SELECT *, row_number() OVER earlier AS place,
        1 + count(*) FILTER (goal = 5) OVER earlier AS journey_no
    FROM everything
    WHERE projectid IS NOT NULL AND clientid IS NOT NULL AND channel IS NOT NULL
        AND hittimestamp >= 1561939200000 AND hittimestamp < 1572566400000
        AND coalesce(goal, -1) IN (5, -1)
    WINDOW earlier AS (
        PARTITION BY projectid, clientid ORDER BY hittimestamp, coalesce(goal, -1), channel
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT projectid, clientid, journey_no, count(*) FILTER (goal = 5) = 1 AS converted,
    count(*) AS touches, min(hittimestamp) AS start_ms, max(hittimestamp) AS end_ms,
    string_agg(channel, '=>' ORDER BY place) AS user_path,
    string_agg(hittimestamp::VARCHAR, '=>' ORDER BY place) AS timeline
FROM cut GROUP BY projectid, clientid, journey_no
