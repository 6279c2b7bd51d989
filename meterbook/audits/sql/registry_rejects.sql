SELECT
    record_no,
    CASE
        WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN list_bool_or([
            json_type(record, part) NOT IN ('OBJECT', 'NULL')
            FOR part IN ['$.project', '$.resource', '$.attributes']
        ]) THEN 'unreadable'
        WHEN (record ->> '$.attributes."Allocated Project ID"') IS NULL THEN 'no_project_id'
        WHEN (record ->> '$.resource.name') IS NULL THEN 'no_cluster'
        WHEN NOT json_exists(record, '$.attributes."Allocated Project Name"') THEN 'no_project_name'
        WHEN NOT json_exists(record, '$.project.pi') THEN 'no_account'
    END AS reason,
    record_json
FROM (SELECT *, try_cast(record_json AS JSON) AS record FROM registry_records)
WHERE reason IS NOT NULL
