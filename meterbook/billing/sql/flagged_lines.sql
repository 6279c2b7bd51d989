WITH calendar AS MATERIALIZED $exclusion_calendar,
flags AS (
    SELECT
        *,
        (account IN (SELECT account FROM account_exclusions WHERE non_billed_su_types IS NULL)) IS TRUE
            AS excluded_account,
        EXISTS (
            FROM calendar AS entry
            WHERE entry.invoice_month = line.invoice_month AND entry.project = lower(line.project)
                AND (entry.cluster_name IS NULL OR entry.cluster_name = line.cluster_name)
        ) AS excluded_project,
        (cluster_name IN ('ocp-test', 'barcelona')) IS TRUE AS excluded_cluster,
        EXISTS (
            FROM calendar AS entry
            WHERE entry.invoice_month = line.invoice_month AND entry.project = lower(line.project)
                AND entry.cluster_name IS NOT DISTINCT FROM line.cluster_name AND billable_override
        ) AS overridden,
        is_course
            AND (institution IN (SELECT display_name FROM institutions WHERE courses_nonbillable)) IS TRUE
            AS excluded_course
    FROM $enriched_lines AS line
)
SELECT
    *,
    NOT excluded_account AND NOT excluded_course
        AND (overridden OR NOT excluded_project AND NOT excluded_cluster) AS is_billable,
    account IS NULL AS missing_account
FROM flags
