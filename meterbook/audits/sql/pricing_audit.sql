WITH compared AS (
    SELECT
        line.*, rate_value AS list_rate,
        round(su_hours * rate::DECIMAL(38, 13), 2)::DECIMAL(21, 2) AS expected_cost
    FROM usage_lines AS line
    LEFT JOIN $rates_as_of AS price
        ON price.invoice_month = line.invoice_month AND rate_name = su_type || ' Rate'
)
SELECT
    line_id,
    CASE
        WHEN su_type IS NULL OR expected_cost IS NULL OR cost IS NULL THEN 'incomplete'
        WHEN list_rate IS NULL THEN 'no_list_rate'
        WHEN rate <> list_rate THEN 'wrong_rate'
        WHEN cost NOT BETWEEN expected_cost - 0.01 AND expected_cost + 0.01 THEN 'wrong_cost'
    END AS issue,
    rate, list_rate, cost, expected_cost
FROM compared
WHERE issue IS NOT NULL
