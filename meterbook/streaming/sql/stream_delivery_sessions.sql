WITH moments AS (
    SELECT
        invoice_month, service, delivered_at,
        epoch_us(delivered_at) - epoch_us(lag(delivered_at) OVER in_order) > 1800000000 AS opens
    FROM (SELECT DISTINCT invoice_month, service, delivered_at FROM usage_lines)
    WINDOW in_order AS (PARTITION BY invoice_month, service ORDER BY delivered_at)
),
sessions AS (
    SELECT *, count(*) FILTER (opens) OVER in_order AS session_no
    FROM moments
    WINDOW in_order AS (PARTITION BY invoice_month, service ORDER BY delivered_at)
)
SELECT
    invoice_month, service, min(delivered_at) AS first_delivered, max(delivered_at) AS last_delivered,
    count(*) AS line_count, count(*) FILTER $arrived_late AS late_lines,
    coalesce(sum(cost), 0)::DECIMAL(21, 2) AS cost
FROM usage_lines
JOIN sessions USING (invoice_month, service, delivered_at)
GROUP BY invoice_month, service, session_no
