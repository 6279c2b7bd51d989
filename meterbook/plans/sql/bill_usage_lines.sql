SELECT
    line_id, invoice_month, project, project_id, account, cluster_name, invoice_email,
    invoice_address, institution, institution_code, su_hours, su_type, rate, cost, base_project,
    is_course, su_charge, charge, is_billable, missing_account, credit, credit_code, subsidy,
    group_name, group_institution, managed, group_balance, prepaid_used, account_balance, balance
FROM $billed_lines
JOIN $hardware_surcharge USING (line_id)
