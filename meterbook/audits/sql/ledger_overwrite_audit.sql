SELECT
    invoice_month,
    account,
    second_used AS recorded,
    coalesce(sum(new_credit), 0)::DECIMAL(21, 2) AS recomputed,
    (recomputed - second_used)::DECIMAL(21, 2) AS difference
FROM $billed_lines
JOIN $first_ledger_entries USING (account)
WHERE age = 1 AND second_used <> 0
GROUP BY invoice_month, account, second_used
HAVING difference <> 0
