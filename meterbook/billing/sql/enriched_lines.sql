WITH registered AS (
    SELECT
        line.* REPLACE (
            if(record_no IS NULL, line.project, record.project) AS project,
            if(record_no IS NULL, line.account, record.account) AS account,
            if(record_no IS NULL, line.institution_code, record.institution_code) AS institution_code
        ),
        coalesce(is_course, false) AS is_course
    FROM (SELECT * REPLACE ($current_cluster AS cluster_name) FROM usage_lines) AS line
    LEFT JOIN $registry_flatten AS record
        ON line.project_id = record.project_id AND line.cluster_name = record.cluster_name
),
addresses AS MATERIALIZED (
    SELECT registered.*, coalesce(canonical, account) AS address
    FROM registered
    LEFT JOIN $alias_resolve AS renamed ON renamed.alias = account
)
SELECT
    addresses.* EXCLUDE (address)
        REPLACE (address AS account, if(address IS NULL, institution, home) AS institution),
    regexp_replace(project, '-[^-]*$', '') AS base_project
FROM addresses
LEFT JOIN $address_institutions USING (address)
