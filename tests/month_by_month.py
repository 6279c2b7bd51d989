"""Simple but slow DuckDB reference that bills one month at a time and updates both ledgers."""

import duckdb
import pyarrow as pa

from meterbook.plain_sql import plain_sql
from meterbook.plans.backfill import REBILLED_COLUMNS
from tests.support import open_duckdb


def _bill_sequentially(conn: duckdb.DuckDBPyConnection, lines_sql: str) -> None:
    """Bill the rows of ``lines_sql`` by month into ``history``, updating the ledgers in place."""
    conn.execute(f"CREATE TABLE all_lines AS {lines_sql}")
    months = conn.sql(
        "SELECT DISTINCT invoice_month FROM all_lines ORDER BY 1"
    ).fetchall()
    for index, (month,) in enumerate(months):
        conn.execute(f"""
            CREATE OR REPLACE TABLE usage_lines AS FROM all_lines WHERE invoice_month = '{month}';
            CREATE OR REPLACE TABLE billed AS {plain_sql("billed_lines")};
            CREATE OR REPLACE TABLE account_ledger AS {plain_sql("updated_account_ledger")};
            CREATE OR REPLACE TABLE prepay_entries AS
                FROM prepay_entries WHERE kind = 'credit'
                UNION ALL BY NAME
                SELECT *, 'debit' AS kind FROM ({plain_sql("updated_debit_ledger")});
            {"INSERT INTO history" if index else "CREATE TABLE history AS"} FROM billed;
            """)
    conn.execute("CREATE OR REPLACE TABLE usage_lines AS FROM all_lines")


def _read_ledgers(conn: duckdb.DuckDBPyConnection) -> pa.Table:
    return conn.sql("""
        SELECT 'account' AS ledger, account AS holder, first_month AS entry_month,
            initial_credit AS amount, first_used, second_used
        FROM account_ledger
        UNION ALL
        SELECT 'debit', group_name, entry_month, amount, NULL, NULL
        FROM prepay_entries WHERE kind = 'debit'
        """).to_arrow_table()


def closed_ledgers(data_dir: str) -> pa.Table:
    """Return both ledgers after closing every month that has uploads."""
    conn = open_duckdb(data_dir)
    _bill_sequentially(conn, plain_sql("delivered_lines"))
    return _read_ledgers(conn)


def rebilled_history(data_dir: str) -> dict[str, pa.Table]:
    """Return the expected results of the backfill and its downstream queries, keyed by name."""
    conn = open_duckdb(data_dir)
    conn.execute(f"""
        CREATE TABLE stored_debits AS
            SELECT entry_month AS invoice_month, group_name, sum(amount)::DECIMAL(21, 2) AS stored
            FROM ({plain_sql("dated_prepay_entries")})
            WHERE kind = 'debit' AND group_name IS NOT NULL AND amount IS NOT NULL
                AND entry_month IN (SELECT invoice_month FROM usage_lines)
            GROUP BY ALL;
        CREATE TABLE stored_entries AS
            SELECT account, padded_month AS stored_month,
                coalesce(initial_credit, 0) AS stored_credit,
                list_sum([0, first_used, second_used])::DECIMAL(21, 2) AS stored_used
            FROM ({plain_sql("first_ledger_entries")});
        DELETE FROM account_ledger;
        DELETE FROM prepay_entries WHERE kind = 'debit';
        """)
    _bill_sequentially(conn, "FROM usage_lines")
    conn.execute("""
        CREATE TABLE new_debits AS
            SELECT entry_month AS invoice_month, group_name, amount AS replayed
            FROM prepay_entries WHERE kind = 'debit'
        """)
    statements = {
        "history_backfill": f"SELECT {', '.join(REBILLED_COLUMNS)} FROM history",
        "debit_reconciliation": """
            SELECT invoice_month, group_name,
                if(stored IS NULL, 'only_replayed', if(replayed > 0, 'different', 'only_stored'))
                    AS status,
                stored, replayed,
                (coalesce(replayed, 0) - coalesce(stored, 0))::DECIMAL(21, 2) AS difference
            FROM stored_debits FULL JOIN new_debits USING (invoice_month, group_name)
            WHERE stored IS DISTINCT FROM replayed""",
        "account_ledger_reconciliation": """
            WITH replayed_entries AS (
                SELECT account, first_month AS replayed_month, initial_credit AS replayed_credit,
                    (first_used + second_used)::DECIMAL(21, 2) AS replayed_used
                FROM account_ledger
            )
            SELECT account,
                CASE
                    WHEN stored_credit IS NULL THEN 'only_replayed'
                    WHEN replayed_credit IS NULL THEN 'only_stored'
                    WHEN stored_month = replayed_month THEN 'other_amount'
                    ELSE 'other_month'
                END AS status,
                * EXCLUDE (account)
            FROM stored_entries FULL JOIN replayed_entries USING (account)
            ANTI JOIN (FROM stored_entries INTERSECT FROM replayed_entries) USING (account)
            WHERE (stored_month < (SELECT min(invoice_month) FROM history)) IS NOT TRUE""",
        "prepay_rollforward": f"""
            WITH unpaid AS (
                SELECT invoice_month, group_name, sum(account_balance) AS left_due
                FROM history GROUP BY ALL
            )
            SELECT invoice_month, group_name,
                (lag(credits, 1, 0) OVER by_month - debits)::DECIMAL(21, 2) AS opening,
                (credits - lag(credits, 1, 0) OVER by_month)::DECIMAL(21, 2) AS paid_in,
                coalesce(replayed, 0) AS debit,
                (opening_balance - debit)::DECIMAL(21, 2) AS closing,
                coalesce(left_due, 0)::DECIMAL(21, 2) AS uncovered
            FROM ({plain_sql("prepay_balance")})
            LEFT JOIN new_debits USING (invoice_month, group_name)
            LEFT JOIN unpaid USING (invoice_month, group_name)
            WINDOW by_month AS (PARTITION BY group_name ORDER BY invoice_month)""",
    }
    results = {name: conn.sql(sql).to_arrow_table() for name, sql in statements.items()}
    return {**results, "ledgers": _read_ledgers(conn)}
