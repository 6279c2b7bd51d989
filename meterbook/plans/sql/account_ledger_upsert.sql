WITH billed AS $latest_billed_lines SELECT * EXCLUDE (entry_no) FROM $updated_account_ledger
