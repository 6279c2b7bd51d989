WITH findings AS (
    SELECT invoice_month, NULL AS kind FROM $billing_months
    UNION ALL SELECT invoice_month, 'project' FROM $registry_uncovered
    UNION ALL SELECT invoice_month, 'age' FROM $ledger_age_violations
    UNION ALL SELECT invoice_month, 'overdrawn' FROM $prepay_balance WHERE overdrawn
    UNION ALL SELECT invoice_month, 'unknown' FROM $prepay_unknown_groups
)
SELECT
    invoice_month,
    count(*) FILTER (kind = 'project') AS uncovered_projects,
    count(*) FILTER (kind = 'age') AS negative_ages,
    count(*) FILTER (kind = 'overdrawn') AS overdrawn_groups,
    count(*) FILTER (kind = 'unknown') AS unknown_groups,
    count(*) = 1 AS may_close
FROM findings
GROUP BY invoice_month
