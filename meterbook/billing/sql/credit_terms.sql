-- Needs `lines` and `settings`.
WITH partners AS (
    SELECT display_name AS institution, min(number) AS partner_no
    FROM institutions
    JOIN $month_spellings ON text = partner_since
    GROUP BY ALL
),
aged AS (
    SELECT
        *,
        if(entry_no IS NULL, 0, month_no - first_no) AS age,
        is_billable
            AND coalesce(su_type, '') NOT IN (
                'OpenShift GPUA100SXM4', 'OpenStack GPUA100SXM4',
                'OpenShift GPUH100', 'OpenStack GPUH100'
            )
            AND (partners_only = 0 OR (partner_no <= month_no) IS TRUE) AS eligible
    FROM lines
    JOIN settings USING (invoice_month)
    LEFT JOIN partners USING (institution)
    LEFT JOIN $first_ledger_entries USING (account)
    WHERE account IS NOT NULL
)
SELECT
    line_id, invoice_month, account AS holder, due, age, eligible,
    CASE
        WHEN age = 0 AND bool_or(eligible) OVER (PARTITION BY invoice_month, account)
            THEN credit_amount
        WHEN age = 1 THEN greatest(coalesce(initial_credit, 0) - coalesce(first_used, 0), 0)
        ELSE 0
    END::DECIMAL(21, 2) AS budget
FROM aged
