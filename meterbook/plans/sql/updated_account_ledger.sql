-- Needs `billed`, the billed lines of one month.
WITH credit_use AS (
    SELECT account, invoice_month, age, credit_budget, coalesce(sum(new_credit), 0) AS used
    FROM billed
    WHERE account IS NOT NULL
    GROUP BY ALL
)
SELECT
    coalesce(entry_no, coalesce(max(entry_no) OVER (), 0) + row_number() OVER ()) AS entry_no,
    account,
    if(age = 0, invoice_month, first_month) AS first_month,
    if(age = 0, credit_budget, initial_credit)::DECIMAL(21, 2) AS initial_credit,
    if(age = 0, used, first_used)::DECIMAL(21, 2) AS first_used,
    if(age = 0, 0, if(age = 1, used, second_used))::DECIMAL(21, 2) AS second_used
FROM account_ledger
FULL JOIN credit_use USING (account)
