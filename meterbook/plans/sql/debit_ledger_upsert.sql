WITH billed AS $latest_billed_lines FROM $updated_debit_ledger
