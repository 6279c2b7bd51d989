SELECT
    *,
    true AS is_billable,
    coalesce(cost, 0) AS due,
    regexp_replace(project, '-[^-]*$', '') AS base_project
FROM usage_lines
