SELECT account, institution, min(invoice_month) AS first_month, min(delivered_at) AS first_delivered
FROM $enriched_lines
ANTI JOIN account_ledger USING (account)
WHERE account IS NOT NULL
GROUP BY ALL
