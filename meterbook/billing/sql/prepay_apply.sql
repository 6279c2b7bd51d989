WITH lines AS $stated_lines
SELECT
    line_id,
    if(group_name IS NULL, invoice_email, contact_email) AS invoice_email,
    group_name, group_institution, managed, prepaid_used, group_balance,
    (due - coalesce(prepaid_used, 0))::DECIMAL(21, 2) AS balance
FROM lines
LEFT JOIN $prepaid_amounts USING (line_id)
