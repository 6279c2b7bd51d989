WITH costs AS MATERIALIZED $monthly_costs
SELECT
    account, this.invoice_month, this.cost,
    list(earlier.cost ORDER BY earlier.cost)[(count(*) + 1) // 2] AS baseline,
    count(*)::INTEGER AS history_months
FROM costs AS this
JOIN costs AS earlier USING (account)
WHERE this.month_no - earlier.month_no BETWEEN 1 AND 6
GROUP BY account, this.invoice_month, this.cost
HAVING history_months >= 3 AND this.cost > 3 * baseline AND this.cost >= baseline + 500
