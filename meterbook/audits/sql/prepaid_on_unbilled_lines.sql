SELECT
    invoice_month,
    group_name,
    count(*) FILTER (NOT is_billable AND prepaid_used <> 0) AS line_count,
    sum(if(is_billable, 0, prepaid_used))::DECIMAL(21, 2) AS misspent,
    sum(if(is_billable, account_balance, 0))::DECIMAL(21, 2) AS unpaid
FROM $billed_lines
GROUP BY ALL
HAVING line_count > 0
