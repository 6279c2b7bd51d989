SELECT
    invoice_month,
    CASE
        WHEN account IS NULL AND is_billable THEN 'billable_no_account'
        WHEN account IS NULL THEN 'nonbillable_no_account'
        WHEN institution = '' THEN 'no_institution'
    END AS issue,
    project, account, count(*) AS line_count, coalesce(sum(cost), 0)::DECIMAL(21, 2) AS cost
FROM $flagged_lines
WHERE issue IS NOT NULL
GROUP BY ALL
