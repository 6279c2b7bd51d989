-- Needs `billed`, the billed lines of one month.
WITH spending AS (
    SELECT group_name, invoice_month AS entry_month, sum(prepaid_used) AS spent
    FROM billed
    GROUP BY ALL
    HAVING spent > 0
)
SELECT group_name, entry_month, coalesce(spent, amount)::DECIMAL(21, 2) AS amount
FROM (FROM prepay_entries WHERE kind = 'debit')
FULL JOIN spending USING (group_name, entry_month)
