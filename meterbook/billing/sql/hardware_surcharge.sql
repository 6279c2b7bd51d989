SELECT
    line_id,
    CASE
        WHEN su_type LIKE '%GPUA100SXM4%' THEN a100_charge
        WHEN su_type LIKE '%GPUH100%' THEN h100_charge
        ELSE 0
    END::DECIMAL(21, 2) AS su_charge,
    (su_hours * su_charge)::DECIMAL(21, 2) AS charge
FROM usage_lines
JOIN $monthly_settings USING (invoice_month)
