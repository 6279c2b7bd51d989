WITH numbered AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS raw_line, generate_subscripts(lines, 1) AS line_no
    FROM $checked_uploads
    WHERE status = 'accepted'
),
split AS MATERIALIZED (
    SELECT
        *,
        regexp_extract_all(
            raw_line || ',', '(\|(?:[^|]|\|\|)*\|)?([^,|][^,]*)?,'
        ) AS pieces,
        [
            nullif(
                replace(regexp_extract(piece, '^\|((?:[^|]|\|\|)*)\|', 1), '||', '|')
                    || regexp_replace(piece, '^\|(?:[^|]|\|\|)*\|', '')[:-2],
                ''
            )
            FOR piece IN pieces
        ] AS fields
    FROM numbered
    WHERE line_no > 1 AND raw_line <> ''
),
picked AS (
    SELECT
        *,
        fields[list_position(header, 'SU Hours (GBhr or SUhr)')] AS hours_text,
        fields[list_position(header, 'Rate')] AS rate_text,
        fields[list_position(header, 'Cost')] AS cost_text
    FROM split
)
SELECT
    file_path,
    line_no,
    invoice_month,
    service,
    fields[list_position(header, 'Invoice Month')] AS stated_month,
    fields[list_position(header, 'Project - Allocation')] AS project,
    fields[list_position(header, 'Project - Allocation ID')] AS project_id,
    fields[list_position(header, 'Manager (PI)')] AS account,
    fields[list_position(header, 'Cluster Name')] AS cluster_name,
    fields[list_position(header, 'Invoice Email')] AS invoice_email,
    fields[list_position(header, 'Invoice Address')] AS invoice_address,
    fields[list_position(header, 'Institution')] AS institution,
    fields[list_position(header, 'Institution - Specific Code')] AS institution_code,
    try_cast(regexp_extract(hours_text, '^[+-]?\d+$') AS BIGINT) AS su_hours,
    fields[list_position(header, 'SU Type')] AS su_type,
    try_cast(
        regexp_extract(rate_text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DECIMAL(21, 13)
    ) AS rate,
    try_cast(
        regexp_extract(cost_text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DECIMAL(21, 2)
    ) AS cost,
    CASE
        WHEN array_to_string(pieces, '') <> raw_line || ',' THEN 'open_quote'
        WHEN len(fields) <> len(header) THEN 'field_count'
        WHEN hours_text IS NOT NULL AND su_hours IS NULL THEN 'bad_hours'
        WHEN rate_text IS NOT NULL AND rate IS NULL THEN 'bad_rate'
        WHEN cost_text IS NOT NULL AND cost IS NULL THEN 'bad_cost'
    END AS reason,
    raw_line
FROM picked
