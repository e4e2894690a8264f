SELECT projectid, marked_path, count(*) AS journeys
FROM (
    SELECT projectid,
        string_agg(channel || if(is_conversion, '[+]', '[-]'), ' | ' ORDER BY step) AS marked_path
    FROM steps GROUP BY projectid, clientid, journey_no)
GROUP BY projectid, marked_path
