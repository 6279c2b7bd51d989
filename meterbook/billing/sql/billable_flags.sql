SELECT
    line_id, excluded_account, excluded_project, excluded_cluster, overridden, excluded_course,
    is_billable, missing_account
FROM $flagged_lines
