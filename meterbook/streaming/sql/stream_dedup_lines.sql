SELECT
    invoice_month, service, count(*) AS line_count,
    coalesce(sum(su_hours), 0)::BIGINT AS su_hours, coalesce(sum(cost), 0)::DECIMAL(21, 2) AS cost
FROM (SELECT DISTINCT * EXCLUDE (line_id, delivered_at) FROM usage_lines)
GROUP BY ALL
