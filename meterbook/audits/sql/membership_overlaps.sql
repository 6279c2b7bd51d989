WITH covered AS (
    SELECT DISTINCT base_project, group_name, padded
    FROM $dated_memberships
    JOIN $month_spellings ON number BETWEEN start_no AND end_no
)
SELECT
    base_project, a.group_name AS group_a, b.group_name AS group_b,
    min(padded) AS first_month, max(padded) AS last_month, count(*) AS shared_months
FROM covered AS a
JOIN covered AS b USING (base_project, padded)
WHERE a.group_name < b.group_name
GROUP BY ALL
