WITH spellings AS MATERIALIZED $month_spellings,
entries AS (
    SELECT billing_rates.*, starts.number AS first_no, ends.number AS last_no
    FROM billing_rates
    JOIN spellings AS starts ON starts.text = from_month
    LEFT JOIN spellings AS ends ON ends.text = until_month
    WHERE rate_value IS NOT NULL
),
found AS (
    SELECT invoice_month, rate_name, (
        SELECT rate_value
        FROM entries
        WHERE entries.rate_name = names.rate_name AND first_no <= month_no
            AND (until_month IS NULL OR last_no >= month_no)
        ORDER BY first_no DESC, entry_no DESC
        LIMIT 1
    ) AS rate_value
    FROM $billing_months,
        (SELECT DISTINCT rate_name FROM billing_rates WHERE rate_name IS NOT NULL) AS names
)
SELECT *, coalesce(round(rate_value, 2), 0)::DECIMAL(21, 2) AS amount FROM found
