WITH prices AS (
    SELECT rate_name, rate_value
    FROM $rates_as_of
    WHERE invoice_month = (SELECT max(invoice_month) FROM usage_lines)
),
repriced AS (
    SELECT *, round(su_hours * rate_value::DECIMAL(38, 13), 2)::DECIMAL(21, 2) - cost AS change
    FROM usage_lines
    LEFT JOIN prices ON rate_name = su_type || ' Rate'
)
SELECT
    account,
    count(change) AS repriced_lines,
    coalesce(sum(cost), 0)::DECIMAL(21, 2) AS actual_cost,
    (actual_cost + coalesce(sum(change), 0))::DECIMAL(21, 2) AS repriced_cost,
    coalesce(sum(change), 0)::DECIMAL(21, 2) AS difference
FROM repriced
GROUP BY account
