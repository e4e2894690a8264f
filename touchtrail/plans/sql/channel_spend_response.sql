WITH entries AS (
    SELECT projectid, channel, cost_date AS day, amount_cents FROM kept_costs
    UNION ALL BY NAME SELECT projectid, channel, day, credit AS earned FROM linear_credit
),
days AS (
    SELECT channels.*, date_trunc('week', calendar.day) AS week,
        coalesce(sum(amount_cents), 0) AS cents, coalesce(fsum(earned), 0) AS conversions
    FROM (SELECT DISTINCT projectid, channel FROM entries) channels
    CROSS JOIN range(DATE '2019-07-01', DATE '2019-11-01', INTERVAL 1 DAY) calendar (day)
    LEFT JOIN entries ON entries.projectid = channels.projectid AND entries.day = calendar.day
        AND entries.channel IS NOT DISTINCT FROM channels.channel
    GROUP BY 1, 2, calendar.day
),
evened AS (
    SELECT *, avg(cents) OVER same_week AS x, avg(conversions) OVER same_week AS y
    FROM days WINDOW same_week AS (PARTITION BY projectid, channel, week)
)
SELECT projectid, channel, count(DISTINCT week) FILTER (x <> 0) AS weeks,
    sum(cents)::BIGINT AS cost_cents, fsum(conversions) AS credit,
    CASE WHEN weeks >= 4 AND cost_cents > 0 AND credit > 0 AND min(x) < max(x)
        THEN regr_slope(y, x) * cost_cents / credit END AS elasticity,
    CASE WHEN elasticity >= 0.05 THEN cost_cents / credit / elasticity END AS marginal_cents
FROM evened GROUP BY projectid, channel
