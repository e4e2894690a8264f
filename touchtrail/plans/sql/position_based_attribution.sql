SELECT projectid, channel,
    fsum(CASE
        WHEN length = 1 THEN 1
        WHEN length = 2 THEN 0.5
        WHEN step IN (1, length) THEN 0.4
        ELSE 0.2::DOUBLE / (length - 2)
    END) AS credit
FROM steps WHERE converted GROUP BY ALL
