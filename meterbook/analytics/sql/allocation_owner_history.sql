WITH owners AS (
    SELECT project_id, cluster_name, invoice_month, account
    FROM (SELECT * REPLACE ($current_cluster AS cluster_name) FROM usage_lines)
    WHERE project_id IS NOT NULL AND cluster_name IS NOT NULL AND account IS NOT NULL
    GROUP BY project_id, cluster_name, invoice_month, account
    QUALIFY row_number() OVER (
        PARTITION BY project_id, cluster_name, invoice_month ORDER BY count(*) DESC, account
    ) = 1
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY project_id, cluster_name ORDER BY invoice_month DESC)
            - row_number() OVER (
                PARTITION BY project_id, cluster_name, account ORDER BY invoice_month DESC
            ) AS later_months_of_others
    FROM owners
)
SELECT
    project_id, cluster_name, min(invoice_month) AS from_month, max(invoice_month) AS last_month,
    account, count(*) AS observed_months, later_months_of_others = 0 AS is_current
FROM runs
GROUP BY project_id, cluster_name, account, later_months_of_others
