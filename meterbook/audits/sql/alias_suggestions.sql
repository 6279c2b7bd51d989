WITH strangers AS (
    SELECT account, lower(trim(account, ' ')) AS typed, count(*) AS line_count
    FROM usage_lines
    ANTI JOIN account_ledger USING (account)
    ANTI JOIN $alias_resolve AS renamed ON renamed.alias = account
    GROUP BY account
),
known AS (
    SELECT DISTINCT account AS known_account, lower(trim(account, ' ')) AS meant FROM account_ledger
),
-- levenshtein counts bytes, and one character has up to four.
close_pairs AS MATERIALIZED (
    FROM strangers, known
    WHERE abs(length(typed) - length(meant)) <= 1 AND levenshtein(typed, meant) <= 4
)
SELECT account, known_account, (typed <> meant)::INTEGER AS distance, line_count
FROM close_pairs
WHERE list_bool_or([
    left(typed, n) = left(meant, n) AND (
        substr(typed, n + 2) IN (substr(meant, n + 1), substr(meant, n + 2))
        OR substr(typed, n + 1) = substr(meant, n + 2)
    )
    FOR n IN generate_series(0, length(typed))
])
