SELECT
    invoice_month, account, count(*) AS line_count,
    coalesce(sum(cost) FILTER (is_billable), 0)::DECIMAL(21, 2) AS billable_cost,
    coalesce(sum(cost) FILTER (NOT is_billable), 0)::DECIMAL(21, 2) AS nonbillable_cost,
    max(delivered_at) AS last_delivered
FROM $flagged_lines
GROUP BY ALL
