SELECT
    grouping(invoice_month, cluster_name, su_type)::INTEGER AS rolled_up,
    invoice_month, cluster_name, su_type,
    count(*) AS line_count,
    count(DISTINCT project_id) AS project_count,
    coalesce(sum(su_hours), 0)::BIGINT AS su_hours,
    coalesce(sum(cost), 0)::DECIMAL(21, 2) AS cost
FROM (SELECT * REPLACE ($current_cluster AS cluster_name) FROM usage_lines)
GROUP BY CUBE (invoice_month, cluster_name, su_type)
