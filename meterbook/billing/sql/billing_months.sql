SELECT DISTINCT invoice_month, $invoice_month_number AS month_no FROM usage_lines
