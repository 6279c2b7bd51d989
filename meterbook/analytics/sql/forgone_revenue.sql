SELECT
    invoice_month,
    institution,
    CASE
        WHEN excluded_account THEN 'account'
        WHEN overridden THEN 'course'
        WHEN excluded_project THEN 'project'
        WHEN excluded_cluster THEN 'cluster'
        ELSE 'course'
    END AS reason,
    count(*) AS line_count,
    count(DISTINCT account) AS account_count,
    coalesce(sum(cost), 0)::DECIMAL(21, 2) AS cost
FROM $flagged_lines
WHERE NOT is_billable
GROUP BY ALL
