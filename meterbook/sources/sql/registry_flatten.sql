WITH records AS MATERIALIZED (
    SELECT record_no, record_json::JSON AS record FROM registry_records WHERE json_valid(record_json)
),
flat AS (
    SELECT
        record ->> '$.attributes."Allocated Project ID"' AS project_id,
        record ->> '$.resource.name' AS cluster_name,
        record ->> '$.attributes."Allocated Project Name"' AS project,
        record ->> '$.project.pi' AS account,
        if(json_exists(record, '$.attributes."Institution-Specific Code"'),
            record ->> '$.attributes."Institution-Specific Code"', 'N/A') AS institution_code,
        coalesce(lower(record ->> '$.attributes."Is Course?"') = 'yes', false) AS is_course,
        record_no
    FROM records
    WHERE json_exists(record, '$.attributes."Allocated Project Name"')
        AND json_exists(record, '$.project.pi')
)
SELECT *
FROM (SELECT * REPLACE ($current_cluster AS cluster_name) FROM flat)
WHERE project_id IS NOT NULL AND cluster_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY project_id, cluster_name ORDER BY record_no DESC) = 1
