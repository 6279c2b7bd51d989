WITH running AS (
    SELECT
        invoice_month, account, unnest([500, 1000, 5000]::DECIMAL(21, 2)[]) AS threshold,
        line_id, delivered_at,
        (sum(coalesce(cost, 0)) OVER (
            PARTITION BY invoice_month, account ORDER BY delivered_at, line_id
        ))::DECIMAL(21, 2) AS running_cost
    FROM usage_lines
    WHERE account IS NOT NULL
)
FROM running
WHERE running_cost >= threshold
QUALIFY row_number() OVER (
    PARTITION BY invoice_month, account, threshold ORDER BY delivered_at, line_id
) = 1
