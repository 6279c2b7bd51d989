WITH mentions AS (
    SELECT invoice_month, group_name, kind
    FROM $dated_prepay_entries
    JOIN $billing_months ON entry_no + (kind = 'debit')::INTEGER <= month_no
    UNION ALL
    SELECT invoice_month, group_name, 'membership'
    FROM $dated_memberships
    JOIN $billing_months ON month_no BETWEEN start_no AND end_no
)
SELECT
    invoice_month,
    group_name,
    count(*) FILTER (kind = 'credit') AS credit_rows,
    count(*) FILTER (kind = 'debit') AS debit_rows,
    count(*) FILTER (kind = 'membership') AS membership_rows
FROM mentions
ANTI JOIN prepay_contacts USING (group_name)
GROUP BY ALL
