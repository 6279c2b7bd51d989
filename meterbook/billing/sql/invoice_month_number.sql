invoice_month[:4]::INTEGER * 12 + invoice_month[6:]::INTEGER - 1
