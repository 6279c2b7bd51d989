WITH charges AS (
    SELECT
        line_id, invoice_month, cost,
        (sum(cost) OVER (PARTITION BY invoice_month ORDER BY line_id))::DECIMAL(21, 2) AS running_cost
    FROM usage_lines
    WHERE cost > 0
),
points AS (
    SELECT invoice_month, unnest(generate_series(2500, ceil(sum(cost))::BIGINT, 5000)) AS point
    FROM charges
    GROUP BY invoice_month
)
SELECT line_id, charges.invoice_month, cost, running_cost, count(*) AS hits
FROM points
ASOF JOIN charges ON points.invoice_month = charges.invoice_month AND point <= running_cost
GROUP BY ALL
