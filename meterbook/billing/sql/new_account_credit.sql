WITH lines AS $stated_lines,
settings AS $monthly_settings,
claims AS (FROM $credit_terms WHERE eligible)
SELECT
    line_id,
    taken AS credit,
    if(taken IS NULL, NULL, '0002') AS credit_code,
    (due - coalesce(taken, 0))::DECIMAL(21, 2) AS balance
FROM lines
LEFT JOIN $spent_line_by_line USING (line_id)
