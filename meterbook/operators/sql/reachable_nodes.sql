-- Every `node` of `edges`, with each `other` node that it can reach, itself included.
WITH RECURSIVE steps AS MATERIALIZED (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
reached(node, other) AS (
    SELECT a, a FROM steps
    UNION
    SELECT node, b FROM reached JOIN steps ON other = a
)
FROM reached
