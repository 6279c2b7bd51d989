SELECT
    invoice_month,
    month_no,
    coalesce(max(amount) FILTER (rate_name = 'GPUA100SXM4 Charge'), 0) AS a100_charge,
    coalesce(max(amount) FILTER (rate_name = 'GPUH100 Charge'), 0) AS h100_charge,
    coalesce(max(amount) FILTER (rate_name = 'New Account Credit'), 0) AS credit_amount,
    coalesce(max(amount) FILTER (rate_name = 'Limit Credit To Partners'), 0) AS partners_only,
    coalesce(max(amount) FILTER (rate_name = 'Institution Subsidy'), 0) AS subsidy_amount
FROM $billing_months
LEFT JOIN $rates_as_of USING (invoice_month)
GROUP BY ALL
