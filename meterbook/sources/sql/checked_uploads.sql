WITH split AS (
    SELECT
        *,
        regexp_split_to_array(coalesce(csv_text, ''), '\r?\n') AS lines,
        string_split(regexp_replace(lines[1], '^\x{FEFF}', ''), ',') AS header,
        regexp_extract(
            file_path,
            '^Invoices/(\d{4}-(?:0[1-9]|1[0-2]))/Service Invoices/(\S+) (\S+) \d+\.csv$',
            ['folder_month', 'service', 'name_month']
        ) AS path,
        path['folder_month'] = path['name_month']
            AND list_contains($service_names, path['service']) AS named,
        row_number() OVER (PARTITION BY file_path ORDER BY uploaded_at DESC, upload_id DESC) AS age
    FROM usage_files
)
SELECT
    upload_id,
    file_path,
    if(named, path.folder_month, NULL) AS invoice_month,
    if(named, path.service, NULL) AS service,
    coalesce(array_to_string([name FOR name IN [
        'Invoice Month', 'Project - Allocation', 'Project - Allocation ID', 'Manager (PI)',
        'Cluster Name', 'Invoice Email', 'Invoice Address', 'Institution',
        'Institution - Specific Code', 'SU Hours (GBhr or SUhr)', 'SU Type', 'Rate', 'Cost'
    ] IF NOT list_contains(header, name)], ', '), '') AS missing_columns,
    CASE
        WHEN NOT named THEN 'ignored'
        WHEN age > 1 THEN 'superseded'
        WHEN missing_columns <> '' THEN 'rejected'
        ELSE 'accepted'
    END AS status,
    header,
    lines
FROM split
