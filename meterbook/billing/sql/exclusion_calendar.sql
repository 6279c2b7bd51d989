WITH entries AS (
    SELECT *, unnest(if(len(clusters) > 0, clusters, [NULL])) AS listed
    FROM project_exclusions
    WHERE project IS NOT NULL
)
SELECT
    invoice_month,
    lower(project) AS project,
    listed.name AS cluster_name,
    bool_or(coalesce(start_month <> '' OR listed.start_month <> '', false)) AS timed,
    bool_or(coalesce(is_billable, false)) AS billable_override
FROM entries
JOIN $billing_months ON CASE
    WHEN start_month <> '' THEN invoice_month BETWEEN start_month AND end_month
    WHEN listed.start_month <> '' THEN invoice_month BETWEEN listed.start_month AND listed.end_month
    ELSE true
END
GROUP BY ALL
