WITH claims AS (SELECT *, account AS holder, 1000.00 AS budget FROM $stated_lines)
SELECT
    line_id,
    taken AS applied,
    (due - coalesce(taken, 0))::DECIMAL(21, 2) AS balance,
    (sum(taken) OVER (PARTITION BY invoice_month, account))::DECIMAL(21, 2) AS budget_used
FROM claims
LEFT JOIN $spent_line_by_line USING (line_id)
