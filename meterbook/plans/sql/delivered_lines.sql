SELECT
    row_number() OVER (
        ORDER BY invoice_month, list_position($service_names, service), file_path, line_no
    ) AS line_id,
    *
FROM $usage_file_ingest
