SELECT group_name, kind, amount, padded AS entry_month, number AS entry_no
FROM prepay_entries
JOIN $month_spellings ON text = entry_month
