WITH settings AS MATERIALIZED $monthly_settings,
waived AS MATERIALIZED (
    WITH lines AS MATERIALIZED (SELECT *, coalesce(cost, 0) AS due FROM $flagged_lines)
    SELECT lines.* REPLACE (due - coalesce(taken, 0) AS due), taken AS waived_credit
    FROM lines
    LEFT JOIN $waived_amounts USING (line_id)
),
credited AS MATERIALIZED (
    WITH lines AS (FROM waived), terms AS $credit_terms, claims AS (FROM terms WHERE eligible)
    SELECT
        lines.* REPLACE (lines.due - coalesce(taken, 0) AS due),
        taken AS new_credit, age, budget AS credit_budget
    FROM lines
    LEFT JOIN terms USING (line_id)
    LEFT JOIN $spent_line_by_line USING (line_id)
),
subsidised AS MATERIALIZED (
    WITH lines AS (FROM credited)
    SELECT lines.* REPLACE (due - coalesce(taken, 0) AS due), coalesce(taken, 0) AS subsidy
    FROM lines
    LEFT JOIN $subsidy_amounts USING (line_id)
),
prepaid AS (WITH lines AS (FROM subsidised) FROM $prepaid_amounts)
SELECT
    * REPLACE (if(group_name IS NULL, invoice_email, contact_email) AS invoice_email),
    list_sum([waived_credit, new_credit])::DECIMAL(21, 2) AS credit,
    CASE
        WHEN waived_credit IS NOT NULL AND new_credit IS NOT NULL THEN '0005,0002'
        WHEN waived_credit IS NOT NULL THEN '0005'
        WHEN new_credit IS NOT NULL THEN '0002'
    END AS credit_code,
    (due - coalesce(prepaid_used, 0))::DECIMAL(21, 2) AS account_balance,
    (account_balance + subsidy)::DECIMAL(21, 2) AS balance
FROM subsidised
LEFT JOIN prepaid USING (line_id)
