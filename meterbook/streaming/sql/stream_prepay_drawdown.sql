SELECT
    invoice_month,
    group_name,
    count(*) AS line_count,
    greatest(max(opening_balance), 0)::DECIMAL(21, 2) AS budget,
    sum(due)::DECIMAL(21, 2) AS demand,
    greatest(budget - demand, 0)::DECIMAL(21, 2) AS remaining,
    greatest(demand - budget, 0)::DECIMAL(21, 2) AS shortfall
FROM $stated_lines
JOIN $prepay_membership USING (invoice_month, base_project)
JOIN $prepay_balance USING (invoice_month, group_name)
GROUP BY invoice_month, group_name
