SELECT
    invoice_month, account, count(*) AS line_count,
    coalesce(
        sum(COLUMNS(['credit', 'subsidy', 'prepaid_used', 'account_balance', 'balance'])), 0
    )::DECIMAL(21, 2)
FROM (
    SELECT invoice_month, account, credit, subsidy, prepaid_used, account_balance, balance
    FROM $charged_lines
)
GROUP BY invoice_month, account
