SELECT
    line_id, invoice_month, cluster_name, project_id, project, base_project, account, institution,
    institution_code, is_course
FROM $enriched_lines
