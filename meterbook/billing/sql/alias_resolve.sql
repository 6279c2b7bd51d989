WITH RECURSIVE renamings AS (
    SELECT names[1] AS head, min(line_no) AS position, unnest(arg_max(names[2:], line_no)) AS listed
    FROM (
        SELECT line_no, string_split(trim(alias_line, E' \t\r\n'), ',') AS names FROM account_aliases
    )
    GROUP BY head
),
walk(alias, name, position) AS (
    SELECT DISTINCT listed, listed, NULL::BIGINT FROM renamings
    UNION ALL
    SELECT alias, arg_min(head, renamings.position), min(renamings.position)
    FROM walk
    JOIN renamings ON listed = name AND (renamings.position > walk.position) IS NOT FALSE
    GROUP BY alias
)
SELECT alias, arg_max(name, position) AS canonical FROM walk GROUP BY alias
