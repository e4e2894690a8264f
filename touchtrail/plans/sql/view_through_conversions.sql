WITH contacts AS (
    SELECT *, if(adr_typenum = '0', 'post_view', 'post_click') AS kind
    FROM touches WHERE src = 'adriver' AND NOT is_conversion
),
matched AS (
    SELECT sale.projectid, coalesce(ad.kind, 'none') AS kind, ad.channel,
        sale.hittimestamp - ad.hittimestamp AS lag_ms
    FROM (SELECT * FROM touches WHERE is_conversion) sale
    LEFT JOIN contacts ad ON ad.projectid = sale.projectid AND ad.clientid = sale.clientid
        AND ad.hittimestamp <= sale.hittimestamp
        AND ad.hittimestamp + if(ad.kind = 'post_view', 7, 30)::BIGINT * 86400000
            >= sale.hittimestamp
    QUALIFY row_number() OVER (
        PARTITION BY sale.projectid, sale.clientid, sale.place
        ORDER BY ad.kind, ad.hittimestamp DESC, ad.channel DESC) = 1
)
SELECT projectid, kind, channel, count(*) AS conversions, avg(lag_ms) AS mean_lag_ms
FROM matched GROUP BY ALL
