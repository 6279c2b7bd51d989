SELECT
    account, invoice_month, $invoice_month_number AS month_no,
    coalesce(sum(cost), 0)::DECIMAL(21, 2) AS cost
FROM usage_lines
WHERE account IS NOT NULL
GROUP BY account, invoice_month
