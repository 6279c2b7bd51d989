-- Needs `lines` with what each is `due`.
WITH claims AS (
    SELECT *, account AS holder, sum(due) OVER (PARTITION BY invoice_month, account) AS budget
    FROM lines
    JOIN (
        SELECT account, arg_max(non_billed_su_types, entry_no) AS waived
        FROM account_exclusions
        GROUP BY account
    ) USING (account)
    WHERE list_contains([entry.name FOR entry IN waived], su_type)
)
FROM $spent_line_by_line
