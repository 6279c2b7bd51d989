FROM $billed_lines WHERE is_billable AND account IS NOT NULL
