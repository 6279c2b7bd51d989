SELECT entry.*, padded AS padded_month, number AS first_no
FROM (
    FROM account_ledger
    WHERE account IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account ORDER BY entry_no) = 1
) AS entry
LEFT JOIN $month_spellings ON text = first_month
