SELECT
    first_line_id, last_line_id, invoice_month, account, project_id, su_type, copies,
    coalesce(cost * (copies - 1), 0)::DECIMAL(21, 2) AS excess_cost
FROM (
    SELECT
        * EXCLUDE (line_id, delivered_at),
        min(line_id) AS first_line_id, max(line_id) AS last_line_id, count(*) AS copies
    FROM usage_lines
    GROUP BY ALL
)
WHERE copies > 1
