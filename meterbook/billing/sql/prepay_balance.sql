SELECT
    invoice_month,
    group_name,
    coalesce(sum(amount) FILTER (kind = 'credit' AND entry_no <= month_no), 0)::DECIMAL(21, 2)
        AS credits,
    coalesce(sum(amount) FILTER (kind = 'debit' AND entry_no < month_no), 0)::DECIMAL(21, 2)
        AS debits,
    (credits - debits)::DECIMAL(21, 2) AS opening_balance,
    opening_balance < 0 AS overdrawn
FROM (SELECT DISTINCT group_name FROM prepay_contacts WHERE group_name IS NOT NULL)
LEFT JOIN $dated_prepay_entries USING (group_name), $billing_months
GROUP BY invoice_month, group_name
