WITH balances AS (
    SELECT invoice_month, institution, account, sum(balance)::DECIMAL(21, 2) AS balance
    FROM $charged_lines
    GROUP BY ALL
)
SELECT
    invoice_month,
    institution,
    (row_number() OVER (peers ORDER BY balance DESC, account))::INTEGER AS place,
    account,
    balance,
    (sum(balance) OVER peers)::DECIMAL(21, 2) AS institution_balance,
    if(institution_balance > 0, balance::DOUBLE / institution_balance::DOUBLE, NULL) AS share
FROM balances
WINDOW peers AS (PARTITION BY invoice_month, institution)
QUALIFY place <= 5
