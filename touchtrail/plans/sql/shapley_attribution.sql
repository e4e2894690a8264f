SELECT projectid, channel, fsum(1 / members) AS credit, credit / conversions AS share
FROM (
    SELECT *, count(*) OVER (PARTITION BY projectid, clientid, journey_no) AS members
    FROM (SELECT DISTINCT projectid, clientid, journey_no, channel FROM steps WHERE converted))
JOIN (SELECT projectid, count(*) AS conversions FROM touches WHERE is_conversion GROUP BY ALL)
    USING (projectid)
GROUP BY projectid, channel, conversions
