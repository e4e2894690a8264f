WITH owned AS (
    SELECT *, coalesce(person_id, clientid) AS person
    FROM (
        SELECT source_table, projectid, clientid, [clientid] AS ids,
            coalesce(hittimestamp >= 1564617600000, false) AS is_recent
        FROM exports
        UNION ALL
        SELECT 'cookie_matches', projectid, clientid, [clientid, other_clientid], false
        FROM cookie_matches)
    LEFT JOIN persons USING (projectid, clientid)
),
decided AS (
    SELECT *,
        CASE WHEN projectid IS NULL OR list_count(ids) < len(ids) THEN is_recent
            ELSE bool_or(is_recent) OVER (PARTITION BY projectid, person) END AS stays
    FROM owned
)
SELECT source_table, projectid, count(*) AS rows_before, count(*) FILTER (stays) AS rows_kept,
    count(*) FILTER (NOT stays) AS rows_erased,
    coalesce(list_unique(flatten(list(ids) FILTER (NOT stays))), 0)::BIGINT AS ids_erased
FROM decided GROUP BY source_table, projectid
