WITH addresses AS (
    SELECT
        account AS address, padded_month AS cohort,
        coalesce(COLUMNS(['initial_credit', 'first_used', 'second_used']), 0)
    FROM $first_ledger_entries
    WHERE padded_month IS NOT NULL
)
SELECT
    cohort,
    home AS institution,
    count(*) AS accounts,
    count(*) FILTER (initial_credit > 0) AS granted_accounts,
    count(*) FILTER (initial_credit > 0 AND first_used + second_used >= initial_credit)
        AS exhausted_accounts,
    sum(initial_credit)::DECIMAL(21, 2) AS granted,
    sum(first_used)::DECIMAL(21, 2) AS first_used,
    sum(second_used)::DECIMAL(21, 2) AS second_used,
    sum(greatest(initial_credit - first_used - second_used, 0))::DECIMAL(21, 2) AS unspent
FROM addresses
JOIN $address_institutions USING (address)
GROUP BY cohort, home
