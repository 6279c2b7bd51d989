WITH lines AS $stated_lines, settings AS $monthly_settings
SELECT invoice_month, holder AS account, age, count(*) FILTER (eligible) AS eligible_lines, budget
FROM $credit_terms
GROUP BY ALL
