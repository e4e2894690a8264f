SELECT projectid, clientid, count(*) FILTER (NOT converted) AS open_touches,
    max(hittimestamp) AS last_touch_ms, arg_max(channel, place) AS last_channel,
    count(*) FILTER (is_conversion) AS past_conversions
FROM steps GROUP BY ALL
HAVING max(day) >= DATE '2019-10-18' AND NOT bool_or(is_conversion AND day >= DATE '2019-10-01')
