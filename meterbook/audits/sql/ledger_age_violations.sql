SELECT
    invoice_month, account, padded_month AS first_month, $invoice_month_number - first_no AS age,
    count(*) AS line_count
FROM $enriched_lines
JOIN $first_ledger_entries USING (account)
WHERE age < 0
GROUP BY ALL
