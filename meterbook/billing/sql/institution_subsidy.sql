WITH lines AS $stated_lines, settings AS $monthly_settings
SELECT
    line_id,
    coalesce(taken, 0) AS subsidy,
    (due - subsidy)::DECIMAL(21, 2) AS account_balance,
    due AS balance
FROM lines
LEFT JOIN $subsidy_amounts USING (line_id)
