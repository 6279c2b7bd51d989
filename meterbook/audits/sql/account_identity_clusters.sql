WITH edges AS (
    SELECT names[1] AS a, unnest(names) AS b
    FROM (SELECT string_split(trim(alias_line, E' \t\r\n'), ',') AS names FROM account_aliases)
),
clustered AS (
    SELECT node AS account, min(other) AS cluster_id, count(*) AS cluster_size
    FROM $reachable_nodes
    GROUP BY node
)
SELECT
    clustered.*,
    coalesce(canonical, account) AS billed_as,
    count(DISTINCT billed_as) OVER (PARTITION BY cluster_id) > 1 AS is_split
FROM clustered
LEFT JOIN $alias_resolve AS renamed ON renamed.alias = account
