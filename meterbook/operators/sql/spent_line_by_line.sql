-- Visits each owner's `claims` one at a time, and gives what every line that it reaches takes.
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY invoice_month, holder ORDER BY line_id) AS turn
    FROM claims
),
walk AS (
    SELECT
        invoice_month, holder, 0::BIGINT AS turn, NULL::BIGINT AS line_id,
        NULL::DECIMAL(21, 2) AS taken, budget::DECIMAL(21, 2) AS left_over
    FROM queue
    WHERE turn = 1
    UNION ALL
    SELECT
        queue.invoice_month, queue.holder, queue.turn, queue.line_id,
        least(due, left_over), left_over - least(due, left_over)
    FROM walk
    JOIN queue ON queue.invoice_month = walk.invoice_month AND queue.holder = walk.holder
        AND queue.turn = walk.turn + 1
    WHERE left_over <> 0
)
SELECT line_id, taken FROM walk WHERE turn > 0
