WITH valid AS MATERIALIZED (SELECT text FROM $month_spellings)
SELECT
    'account_ledger' AS source_table,
    unnest(['missing_key', 'bad_month', 'missing_amount', 'repeated_key']) AS violation,
    unnest([
        count(*) - count(account),
        count(*) - count(*) FILTER (first_month IN (FROM valid)),
        count(*) FILTER (initial_credit IS NULL OR first_used IS NULL OR second_used IS NULL),
        count(account) - count(DISTINCT account)
    ]) AS row_count
FROM account_ledger
UNION ALL
SELECT 'prepay_contacts', unnest(['missing_key', 'repeated_key', 'bad_flag']), unnest([
    count(*) - count(group_name),
    count(group_name) - count(DISTINCT group_name),
    count(*) - count(*) FILTER (managed IN ('Yes', 'No'))
])
FROM prepay_contacts
UNION ALL
SELECT 'prepay_projects', unnest(['missing_key', 'bad_month']), unnest([
    count(*) FILTER (group_name IS NULL OR base_project IS NULL),
    count(*) - count(*) FILTER (start_month IN (FROM valid) AND end_month IN (FROM valid))
])
FROM prepay_projects
UNION ALL
SELECT 'prepay_projects', 'reversed_period', count(*) FROM $dated_memberships WHERE start_no > end_no
UNION ALL
SELECT 'prepay_entries', unnest(['missing_key', 'bad_month', 'missing_amount']), unnest([
    count(*) - count(group_name),
    count(*) - count(*) FILTER (entry_month IN (FROM valid)),
    count(*) - count(amount)
])
FROM prepay_entries
UNION ALL
SELECT 'prepay_entries', 'repeated_key', count(*) - count(DISTINCT (group_name, entry_no))
FROM $dated_prepay_entries
WHERE kind = 'debit' AND group_name IS NOT NULL
