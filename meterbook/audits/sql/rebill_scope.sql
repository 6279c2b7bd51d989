WITH edges AS (
    SELECT 'a' || account AS a, coalesce('g' || group_name, a) AS b
    FROM $enriched_lines
    LEFT JOIN $prepay_membership USING (invoice_month, base_project)
    WHERE account IS NOT NULL
)
SELECT
    node[2:] AS account,
    min(other)[2:] AS scope_id,
    count(*) FILTER (other LIKE 'a%') AS account_count,
    count(*) FILTER (other LIKE 'g%') AS group_count
FROM $reachable_nodes
WHERE node LIKE 'a%'
GROUP BY node
