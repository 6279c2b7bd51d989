WITH latest AS (FROM $billing_months ORDER BY month_no DESC LIMIT 1),
recent AS (
    SELECT
        group_name,
        sum(prepaid_used) FILTER (back = 0) AS used,
        sum(account_balance + coalesce(prepaid_used, 0)) AS demand
    FROM (SELECT *, (SELECT month_no FROM latest) - $invoice_month_number AS back FROM $billed_lines)
    WHERE back < 3
    GROUP BY group_name
)
SELECT
    group_name,
    (greatest(opening_balance, 0) - coalesce(used, 0))::DECIMAL(21, 2) AS closing_balance,
    coalesce(demand, 0)::DECIMAL(21, 2) AS recent_demand,
    if(demand > 0, (300 * closing_balance)::BIGINT // (100 * recent_demand)::BIGINT, NULL)
        AS months_left,
    coalesce(months_left < 2, false) AS needs_top_up
FROM $prepay_balance
JOIN latest USING (invoice_month)
LEFT JOIN recent USING (group_name)
