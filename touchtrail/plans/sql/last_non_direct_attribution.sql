SELECT projectid, clientid, journey_no, end_ms AS conversion_ms, channel,
    hittimestamp AS touch_ms, length - step AS skipped
FROM steps WHERE converted
QUALIFY row_number() OVER (
    PARTITION BY projectid, clientid, journey_no
    ORDER BY channel = '(direct) / (none)', step DESC) = 1
