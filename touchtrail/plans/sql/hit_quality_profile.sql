SELECT source_table, projectid, src, count(*) AS hits,
    count(*) FILTER (clientid IS NULL) AS no_client,
    count(*) FILTER (hittimestamp IS NULL) AS no_time,
    count(*) FILTER (hittimestamp NOT BETWEEN 1561939200000 AND 1572566399999) AS outside_window,
    count(*) FILTER (channel IS NULL) AS no_channel,
    count(*) FILTER (contains(channel, '=>')) AS has_separator,
    count(*) - count(DISTINCT (clientid, hittimestamp, ga_sourcemedium, utm_source, utm_medium,
        adr_typenum, adr_profile, ga_location, goal)) AS repeats,
    min(hittimestamp) AS first_ms, max(hittimestamp) AS last_ms
FROM labelled GROUP BY ALL
