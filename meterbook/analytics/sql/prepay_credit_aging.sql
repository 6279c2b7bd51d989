WITH nets AS (
    SELECT
        group_name, kind, entry_month, entry_no, sum(amount) AS net,
        sum(net) OVER (PARTITION BY group_name, kind ORDER BY entry_no) AS reach
    FROM $dated_prepay_entries
    WHERE group_name IS NOT NULL
    GROUP BY group_name, kind, entry_month, entry_no
    HAVING net > 0
),
matched AS (
    SELECT
        group_name, paid.entry_month AS credit_month, spent.entry_month AS debit_month,
        least(paid.reach, spent.reach) - greatest(paid.reach - paid.net, spent.reach - spent.net)
            AS amount,
        spent.entry_no - paid.entry_no AS age_months
    FROM nets AS paid
    JOIN nets AS spent USING (group_name)
    WHERE paid.kind = 'credit' AND spent.kind = 'debit' AND amount > 0
),
unmatched AS (
    SELECT
        nets.group_name,
        if(kind = 'credit', entry_month, NULL),
        if(kind = 'debit', entry_month, NULL),
        net - coalesce(sum(amount), 0) AS rest,
        NULL
    FROM nets
    LEFT JOIN matched ON matched.group_name = nets.group_name
        AND entry_month = if(kind = 'credit', credit_month, debit_month)
    GROUP BY nets.group_name, kind, entry_month, net
    HAVING rest > 0
)
SELECT * REPLACE (amount::DECIMAL(21, 2) AS amount) FROM (FROM matched UNION ALL FROM unmatched)
