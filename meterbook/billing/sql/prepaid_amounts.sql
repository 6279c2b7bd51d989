-- Needs `lines`.
WITH claims AS MATERIALIZED (
    SELECT *, group_name AS holder, greatest(opening_balance, 0) AS budget
    FROM lines
    JOIN $prepay_membership USING (invoice_month, base_project)
    JOIN $prepay_balance USING (invoice_month, group_name)
)
SELECT
    line_id, contact_email, group_name, group_institution, managed, taken AS prepaid_used,
    (budget - coalesce(sum(taken) OVER (PARTITION BY invoice_month, group_name), 0))::DECIMAL(21, 2)
        AS group_balance
FROM claims
LEFT JOIN $spent_line_by_line USING (line_id)
