WITH usage_lines AS MATERIALIZED (FROM $delivered_lines WHERE invoice_month = '2026-01')
SELECT file_path, line_no, billed.* EXCLUDE (line_id)
FROM usage_lines
JOIN $bill_usage_lines AS billed USING (line_id)
