SELECT projectid, ad_views, count(*) AS clients, count(*) FILTER (converted) AS converters,
    converters / clients AS conversion_rate,
    (sum(clients) OVER (PARTITION BY projectid ORDER BY ad_views DESC))::BIGINT AS clients_at_least
FROM (
    SELECT projectid, clientid, converted,
        count(*) FILTER (src = 'adriver' AND adr_typenum = '0' AND NOT is_conversion) AS ad_views
    FROM steps WHERE journey_no = 1 GROUP BY ALL)
GROUP BY projectid, ad_views
