WITH files AS $usage_file_check,
expected AS (
    SELECT DISTINCT invoice_month, unnest($service_names) AS service
    FROM files
    WHERE invoice_month IS NOT NULL
),
loaded AS (
    SELECT invoice_month, service, count(*) AS lines, sum(cost) AS total
    FROM $usage_file_ingest
    GROUP BY ALL
)
SELECT
    invoice_month,
    service,
    count(*) FILTER (status = 'accepted') AS accepted_files,
    count(*) FILTER (status = 'rejected') AS rejected_files,
    count(*) FILTER (status = 'superseded') AS superseded_files,
    coalesce(max(lines), 0) AS line_count,
    coalesce(max(total), 0)::DECIMAL(21, 2) AS cost,
    accepted_files = 0 AS is_missing
FROM expected
LEFT JOIN files USING (invoice_month, service)
LEFT JOIN loaded USING (invoice_month, service)
GROUP BY invoice_month, service
