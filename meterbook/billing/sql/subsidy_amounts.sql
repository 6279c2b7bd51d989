-- Needs `lines` and `settings`.
WITH claims AS (
    SELECT line_id, invoice_month, account AS holder, due, subsidy_amount AS budget
    FROM lines
    JOIN settings USING (invoice_month)
    WHERE is_billable AND institution = 'Quillmoor University'
)
FROM $spent_line_by_line
