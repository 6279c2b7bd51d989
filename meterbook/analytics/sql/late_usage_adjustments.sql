WITH on_time AS MATERIALIZED (FROM usage_lines WHERE NOT $arrived_late),
closed AS (
    WITH usage_lines AS (FROM on_time)
    SELECT line_id, account_balance AS closed_balance FROM $charged_lines
)
SELECT
    invoice_month,
    account,
    count(*) - count(closed_balance) AS late_lines,
    coalesce(sum(closed_balance), 0)::DECIMAL(21, 2) AS closed_due,
    sum(account_balance)::DECIMAL(21, 2) AS rebilled_due,
    (rebilled_due - closed_due)::DECIMAL(21, 2) AS adjustment
FROM $charged_lines
LEFT JOIN closed USING (line_id)
GROUP BY invoice_month, account
HAVING adjustment <> 0
