SELECT
    invoice_month, project, cluster_name, count(*) AS line_count,
    coalesce(sum(cost), 0)::DECIMAL(21, 2) AS cost
FROM $flagged_lines
ANTI JOIN $registry_flatten USING (project, cluster_name)
WHERE overridden OR NOT excluded_project AND NOT excluded_cluster
GROUP BY ALL
