WITH lines AS MATERIALIZED (
    SELECT
        account, cost, $invoice_month_number AS month_no,
        min(invoice_month) OVER (PARTITION BY account) AS cohort,
        month_no - min(month_no) OVER (PARTITION BY account) AS age
    FROM $enriched_lines
    WHERE account IS NOT NULL
),
grid AS (
    SELECT
        cohort,
        count(DISTINCT account) AS cohort_size,
        unnest(generate_series((SELECT max(month_no) FROM $billing_months) - min(month_no))) AS age
    FROM lines
    GROUP BY cohort
)
SELECT
    cohort,
    grid.age::INTEGER AS age,
    cohort_size,
    count(DISTINCT account) AS active_accounts,
    coalesce(sum(cost), 0)::DECIMAL(21, 2) AS cost,
    active_accounts / cohort_size AS retention
FROM grid
LEFT JOIN lines USING (cohort, age)
GROUP BY cohort, grid.age, cohort_size
