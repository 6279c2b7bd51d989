SELECT
    ['institution', 'month', NULL, 'all'][grouping(invoice_month, institution) + 1] AS grain,
    invoice_month,
    institution,
    coalesce(sum(cost), 0)::DECIMAL(21, 2) AS gross_cost,
    coalesce(sum(cost) FILTER (NOT is_billable), 0)::DECIMAL(21, 2) AS nonbillable_cost,
    coalesce(sum(cost) FILTER (is_billable AND NOT charged), 0)::DECIMAL(21, 2) AS unassigned_cost,
    coalesce(sum(credit) FILTER (charged), 0)::DECIMAL(21, 2) AS credit,
    coalesce(sum(subsidy) FILTER (charged), 0)::DECIMAL(21, 2) AS subsidy,
    coalesce(sum(prepaid_used) FILTER (charged), 0)::DECIMAL(21, 2) AS prepaid_used,
    coalesce(sum(account_balance) FILTER (charged), 0)::DECIMAL(21, 2) AS account_due
FROM (SELECT *, is_billable AND NOT missing_account AS charged FROM $billed_lines)
GROUP BY ROLLUP (invoice_month, institution)
