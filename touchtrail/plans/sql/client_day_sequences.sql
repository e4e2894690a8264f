SELECT projectid, clientid, day,
    list(channel || mark ORDER BY place) AS channel_seq,
    list(hittimestamp || mark ORDER BY place) AS hts_seq,
    list(hittimestamp::VARCHAR ORDER BY place) AS time_seq
FROM (SELECT *, if(is_conversion, '::_get@conv', '::_get@no_conv') AS mark FROM touches)
GROUP BY ALL
