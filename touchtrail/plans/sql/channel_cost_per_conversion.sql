WITH spend AS (
    SELECT projectid, strftime(cost_date, '%Y-%m') AS month, channel, sum(amount_cents) AS cents
    FROM kept_costs GROUP BY ALL
),
earned AS (
    SELECT projectid, strftime(day, '%Y-%m') AS month, channel, fsum(credit) AS conversions
    FROM linear_credit GROUP BY ALL
)
SELECT projectid, month, channel, coalesce(cents, 0)::BIGINT AS cost_cents,
    coalesce(conversions, 0) AS credit, cost_cents / conversions AS cents_per_conversion
FROM spend FULL JOIN earned USING (projectid, month, channel)
