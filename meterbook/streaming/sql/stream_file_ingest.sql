SELECT
    file_path, upload_id, invoice_month, service, count(*) AS line_count,
    coalesce(sum(su_hours), 0)::BIGINT AS su_hours, coalesce(sum(cost), 0)::DECIMAL(21, 2) AS cost
FROM $usage_file_ingest
JOIN (SELECT file_path, upload_id FROM $usage_file_check WHERE status = 'accepted') USING (file_path)
GROUP BY ALL
