WITH costs AS MATERIALIZED $monthly_costs,
grid AS (
    SELECT account, unnest(generate_series(min(month_no), max(month_no))) AS n
    FROM costs
    GROUP BY account
),
summed AS (
    SELECT
        account, n, min(month_no) AS first_no,
        sum(if(month_no = n, cost, 0)) AS this_month,
        sum(if(month_no = n - 1, cost, 0)) AS month_before,
        sum(if(month_no BETWEEN n - 2 AND n, cost, 0)) AS three_months,
        sum(if(month_no BETWEEN n - n % 12 AND n, cost, 0)) AS this_year
    FROM grid
    JOIN costs USING (account)
    GROUP BY account, n
)
SELECT
    account,
    printf('%04d-%02d', n // 12, n % 12 + 1) AS invoice_month,
    this_month::DECIMAL(21, 2) AS cost,
    if(n > first_no, this_month - month_before, NULL)::DECIMAL(21, 2) AS cost_change,
    three_months::DECIMAL(21, 2) AS trailing_cost,
    this_year::DECIMAL(21, 2) AS year_to_date
FROM summed
