WITH counts AS (
    SELECT projectid, src,
        CASE WHEN hittimestamp >= 946684800000
                AND hittimestamp < epoch_us(received_at) // 1000 + 86400000
            THEN greatest(epoch_us(received_at) // 1000 - hittimestamp, 0) // 86400000
        END AS days_late,
        count(*) AS lines, count(*) FILTER (goal = 5) AS conversions
    FROM typed_lines GROUP BY 1, 2, 3
)
SELECT *,
    CASE WHEN days_late IS NOT NULL
        THEN sum(lines) OVER (platform ORDER BY days_late) / sum(lines) OVER platform
    END AS arrived_share
FROM counts
WINDOW platform AS (PARTITION BY projectid, src, days_late IS NULL)
