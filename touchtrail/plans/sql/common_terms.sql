-- Terms that the other statements build on: channels, touches, journeys, deliveries and requests.
-- They are written for DuckDB, as plainly as possible and for the default study and scope.
-- 1561939200000, 1569888000000 and 1572566400000 are 2019-07-01, 2019-10-01 and 2019-11-01 UTC.
exports AS (
    SELECT 'hits_history' AS source_table, * FROM hits_history
    UNION ALL BY NAME
    SELECT 'hits_current' AS source_table, * FROM hits_current
),
hits AS (
    SELECT projectid, clientid, hittimestamp, ga_sourcemedium, utm_source, utm_medium,
        adr_typenum, adr_profile, ga_location, goal, src
    FROM exports
),
typed_lines AS (
    SELECT line.* REPLACE (n[1] AS projectid, n[2] AS hittimestamp, n[3] AS goal),
        nullif(concat_ws(',',
            CASE WHEN line.projectid IS NOT NULL AND n[1] IS NULL THEN 'projectid' END,
            CASE WHEN line.hittimestamp IS NOT NULL AND n[2] IS NULL THEN 'hittimestamp' END,
            CASE WHEN line.goal IS NOT NULL AND n[3] IS NULL THEN 'goal' END), '') AS malformed
    FROM (SELECT DISTINCT * FROM hit_deliveries) line,
        LATERAL (
            SELECT [
                try_cast(
                    regexp_extract(t, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]*)?[\x00-\x20]*$', 1)
                    AS BIGINT)
                FOR t IN [line.projectid, line.hittimestamp, line.goal]] AS n)
),
winning_lines AS (
    SELECT * EXCLUDE (line_id, received_at, malformed)
    FROM typed_lines
    WHERE malformed IS NULL AND projectid IS NOT NULL AND clientid IS NOT NULL
        AND hittimestamp IS NOT NULL AND src IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY projectid, clientid, hittimestamp, src, coalesce(goal, -1)
        ORDER BY received_at DESC, line_id DESC) = 1
),
merged_hits AS (
    WITH stored AS (
        SELECT * EXCLUDE (utm_campaign, landing_url), coalesce(goal, -1) AS g FROM hits_current),
    delivered AS (SELECT *, coalesce(goal, -1) AS g FROM winning_lines)
    SELECT * EXCLUDE (g), 'kept' AS outcome
    FROM stored ANTI JOIN delivered USING (projectid, clientid, hittimestamp, src, g)
    UNION ALL BY NAME
    SELECT * EXCLUDE (g), 'updated' AS outcome
    FROM delivered SEMI JOIN stored USING (projectid, clientid, hittimestamp, src, g)
    UNION ALL BY NAME
    SELECT * EXCLUDE (g), 'inserted' AS outcome
    FROM delivered ANTI JOIN stored USING (projectid, clientid, hittimestamp, src, g)
),
labelled_rows AS NOT MATERIALIZED (
    SELECT *, nullif(regexp_replace(
        CASE
            WHEN src = 'adriver' THEN CASE WHEN adr_typenum = '0' THEN 'view:' ELSE 'click:' END
                || coalesce(utm_source, 'null') || ' / ' || coalesce(utm_medium, 'null')
                || ':' || adr_profile
            WHEN src = 'seizmik' THEN 'seizmik_channel'
            WHEN src IN ('ga', 'bq') THEN ga_sourcemedium
        END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS channel
    FROM (
        SELECT * FROM exports
        UNION ALL BY NAME SELECT 'merged_hits' AS source_table, * FROM merged_hits
        UNION ALL BY NAME SELECT 'typed_lines' AS source_table, * FROM typed_lines)
),
labelled AS (SELECT * FROM labelled_rows WHERE source_table IN ('hits_history', 'hits_current')),
usable AS (
    SELECT *, coalesce(goal = 5, false) AS is_conversion, epoch_ms(hittimestamp)::DATE AS day
    FROM labelled
    WHERE projectid IS NOT NULL AND clientid IS NOT NULL AND channel IS NOT NULL
        AND hittimestamp >= 1561939200000 AND hittimestamp < 1572566400000
),
touches AS MATERIALIZED (
    SELECT projectid, clientid, hittimestamp, day, is_conversion, channel, src, adr_typenum,
        ga_location,
        row_number() OVER (
            PARTITION BY projectid, clientid ORDER BY hittimestamp, is_conversion, channel) AS place
    FROM usable WHERE coalesce(goal, -1) IN (5, -1)
),
steps AS (
    SELECT *,
        row_number() OVER (journey ORDER BY place) AS step,
        lag(channel) OVER (journey ORDER BY place) AS previous_channel,
        count(*) OVER journey AS length,
        bool_or(is_conversion) OVER journey AS converted,
        max(hittimestamp) OVER journey AS end_ms
    FROM (
        SELECT *, 1 + count(*) FILTER (is_conversion) OVER (
            PARTITION BY projectid, clientid ORDER BY place
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS journey_no
        FROM touches)
    WINDOW journey AS (PARTITION BY projectid, clientid, journey_no)
),
journeys AS (
    SELECT projectid, clientid, journey_no, converted, length AS touches,
        min(hittimestamp) AS start_ms, end_ms,
        string_agg(channel, '=>' ORDER BY step) AS user_path,
        string_agg(hittimestamp::VARCHAR, '=>' ORDER BY step) AS timeline
    FROM steps GROUP BY ALL
),
linear_credit AS (
    SELECT projectid, epoch_ms(end_ms)::DATE AS day, channel, fsum(1 / length) AS credit,
        count(DISTINCT (clientid, journey_no)) AS journeys
    FROM steps WHERE converted GROUP BY 1, 2, 3
),
kept_costs AS (
    SELECT * REPLACE (
        nullif(regexp_replace(channel, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS channel)
    FROM ad_costs
    QUALIFY row_number() OVER (PARTITION BY cost_id ORDER BY reported_at DESC) = 1
        AND cost_date BETWEEN DATE '2019-07-01' AND DATE '2019-10-31'
),
checked_requests AS (
    SELECT *,
        CASE
            WHEN projectid IS NULL OR product_name IS NULL OR output_path IS NULL
                OR date_start IS NULL OR date_finish IS NULL
                OR coalesce(len(target_numbers), 0) = 0 OR coalesce(len(source_platform), 0) = 0
                OR list_count(target_numbers) < len(target_numbers)
                OR list_count(source_platform) < len(source_platform) THEN 'missing'
            WHEN start_ms IS NULL OR finish_ms IS NULL THEN 'bad_date'
            WHEN start_ms >= finish_ms THEN 'bad_order'
            ELSE 'ok'
        END AS status
    FROM (
        SELECT *,
            CASE WHEN regexp_full_match(date_start, '[12][0-9]{3}-[0-9]{2}-[0-9]{2}')
                THEN epoch_ms(try_cast(date_start AS DATE)) END AS start_ms,
            CASE WHEN regexp_full_match(date_finish, '[12][0-9]{3}-[0-9]{2}-[0-9]{2}')
                THEN epoch_ms(try_cast(date_finish AS DATE)) END AS finish_ms
        FROM (
            SELECT request_id, projectid, target_numbers,
                regexp_replace(
                    COLUMNS('^(date_start|date_finish|product_name|output_path)$'),
                    '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS "\1",
                [regexp_replace(p, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                    FOR p IN source_platform] AS source_platform
            FROM report_requests))
),
runs AS (
    SELECT run, 2 AS projectid, first_ms, 1569888000000 AS start_ms, 1572566400000 AS finish_ms,
        open_ended, goals, platforms, product
    FROM (VALUES
        ('lookback', 1561939200000, false, [5], ['adriver', 'bq'], 'null'),
        ('window', 1569888000000, false, [5], ['adriver', 'bq'], 'null'),
        ('share', 1569888000000, true, [5], ['adriver', 'bq'], 'null'),
        ('product', 1561939200000, false, [5, 7], ['adriver', 'seizmik', 'ga', 'bq'], 'plan_plus')
    ) fixed (run, first_ms, open_ended, goals, platforms, product)
    UNION ALL
    SELECT request_id::VARCHAR, projectid, 1561939200000, start_ms, finish_ms, false,
        target_numbers, source_platform, product_name
    FROM checked_requests WHERE status = 'ok'
),
run_hits AS (
    SELECT run, start_ms, finish_ms, clientid, hittimestamp, goal, src, channel,
        coalesce(goal, -1) <> -1 AS is_conversion,
        CASE WHEN is_conversion THEN 'get@conv' ELSE 'get@no_conv' END AS mark,
        is_conversion AND hittimestamp >= start_ms AND hittimestamp < finish_ms AS qualifies
    FROM labelled JOIN runs USING (projectid)
    WHERE hittimestamp >= first_ms AND (open_ended OR hittimestamp < finish_ms)
        AND list_contains(platforms, src)
        AND (product IN ('', 'null') OR ga_location = product)
        AND (coalesce(goal, -1) = -1 OR list_contains(goals, goal))
),
run_steps AS (
    SELECT *, row_number() OVER earlier AS position,
        count(*) FILTER (is_conversion) OVER earlier AS piece
    FROM run_hits
    WHERE clientid IS NOT NULL AND channel IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY run, clientid ORDER BY hittimestamp, is_conversion, channel
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY bool_or(qualifies) OVER (PARTITION BY run, clientid)
),
run_journeys AS (
    SELECT run, clientid, bool_or(is_conversion) AS converted,
        row_number() OVER (PARTITION BY run, clientid ORDER BY piece) AS journey_no,
        string_agg(channel, '=>' ORDER BY position) AS user_path,
        string_agg(hittimestamp::VARCHAR, '=>' ORDER BY position) AS timeline,
        list(channel || '::_' || mark ORDER BY position) AS labels,
        list(hittimestamp || '::_' || mark ORDER BY position) AS marked_times,
        list(hittimestamp ORDER BY position) AS times
    FROM run_steps GROUP BY run, clientid, piece
    HAVING NOT converted OR max(hittimestamp) >= max(start_ms)
),
run_frequencies AS (
    SELECT run, user_path, count(*) AS "count" FROM run_journeys WHERE converted GROUP BY ALL
),
run_shares AS (
    SELECT run, user_path AS paths,
        nullif(count(*) FILTER (converted), 0) AS "true",
        nullif(count(*) FILTER (NOT converted), 0) AS "false",
        "true" / sum("true") OVER (PARTITION BY run) AS share
    FROM run_journeys GROUP BY run, user_path
),
persons AS (
    WITH RECURSIVE links AS (
        SELECT projectid, unnest([clientid, other_clientid]) AS a,
            unnest([other_clientid, clientid]) AS b
        FROM cookie_matches
        WHERE projectid IS NOT NULL AND clientid IS NOT NULL AND other_clientid IS NOT NULL),
    smallest (projectid, clientid, person_id) USING KEY (projectid, clientid) AS (
        SELECT DISTINCT projectid, a, a FROM links
        UNION ALL
        SELECT links.projectid, b, min(news.person_id)
        FROM smallest news
        JOIN links ON links.projectid = news.projectid AND a = news.clientid
        JOIN recurring.smallest known ON known.projectid = news.projectid AND known.clientid = b
        WHERE news.person_id < known.person_id
        GROUP BY ALL)
    SELECT * FROM smallest
)
