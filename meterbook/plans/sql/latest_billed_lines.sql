FROM $billed_lines WHERE invoice_month = (SELECT max(invoice_month) FROM usage_lines)
