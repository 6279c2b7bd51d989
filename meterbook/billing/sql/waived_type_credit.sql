WITH lines AS $stated_lines
SELECT
    line_id,
    taken AS credit,
    if(taken IS NULL, NULL, '0005') AS credit_code,
    (due - coalesce(taken, 0))::DECIMAL(21, 2) AS balance
FROM lines
LEFT JOIN $waived_amounts USING (line_id)
