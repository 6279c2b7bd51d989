WITH lines AS MATERIALIZED $enriched_lines,
unused AS (
    SELECT 'account_exclusions' AS source_table, account AS item
    FROM account_exclusions
    ANTI JOIN lines USING (account)
    UNION ALL
    SELECT 'project_exclusions', entry.project
    FROM project_exclusions AS entry
    ANTI JOIN lines ON lower(entry.project) = lower(lines.project)
    UNION ALL
    SELECT 'prepay_projects', base_project FROM prepay_projects ANTI JOIN lines USING (base_project)
)
SELECT source_table, item, count(*) AS entry_count FROM unused WHERE item IS NOT NULL GROUP BY ALL
