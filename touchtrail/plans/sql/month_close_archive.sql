WITH stored AS (
    SELECT * EXCLUDE (source_table, adr_format, utm_campaign, landing_url),
        count(*) FILTER (source_table = 'hits_history') AS a,
        count(*) FILTER (source_table = 'hits_current') AS b
    FROM exports GROUP BY ALL
)
SELECT projectid,
    CASE WHEN hittimestamp BETWEEN 0 AND 253402300799999
        THEN strftime(epoch_ms(hittimestamp), '%Y-%m') ELSE 'unknown' END AS month,
    sum(a)::BIGINT AS history_rows, sum(b)::BIGINT AS current_rows,
    sum(least(a, b))::BIGINT AS overlap_rows, sum(greatest(a, b))::BIGINT AS archived_rows
FROM stored GROUP BY ALL
