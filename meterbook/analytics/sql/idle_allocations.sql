WITH uses AS (
    SELECT
        project_id, $current_cluster AS cluster_name, invoice_month, cost,
        (SELECT max(month_no) FROM $billing_months) - $invoice_month_number AS back
    FROM usage_lines
    WHERE su_hours > 0
)
SELECT
    project_id, cluster_name, project, account, max(invoice_month) AS last_used,
    min(back) AS idle_months, coalesce(sum(cost), 0)::DECIMAL(21, 2) AS lifetime_cost
FROM $registry_flatten
LEFT JOIN uses USING (project_id, cluster_name)
GROUP BY ALL
HAVING count(*) FILTER (back < 3) = 0
