SELECT projectid, (row_number() OVER ranking)::INTEGER AS path_rank, user_path,
    conversions, clients, conversions / total AS share,
    sum(conversions) OVER ranking / total AS cumulative_share
FROM (
    SELECT projectid, user_path, count(*) AS conversions, count(DISTINCT clientid) AS clients,
        sum(count(*)) OVER (PARTITION BY projectid) AS total
    FROM journeys WHERE converted GROUP BY projectid, user_path)
WINDOW ranking AS (PARTITION BY projectid ORDER BY conversions DESC, user_path)
QUALIFY path_rank <= 20
