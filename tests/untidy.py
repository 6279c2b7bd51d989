"""Create a copy of the sample tables with synthetic data quality issues for testing."""

from pathlib import Path

from meterbook.schemas import TABLES
from tests.support import open_duckdb

_NON_NULLABLE_COLUMNS = {
    "line_id",
    "upload_id",
    "file_id",
    "record_no",
    "line_no",
    "entry_no",
    "invoice_month",
    "service",
    "delivered_at",
    "file_path",
    "uploaded_at",
    "alias_line",
    "kind",
}

_EDGE_CASE_SQL = """
DELETE FROM usage_lines WHERE invoice_month = '2025-02';
UPDATE usage_lines SET cost = -cost, su_hours = -su_hours WHERE hash(line_id, 'refund') % 12 = 0;
UPDATE usage_lines SET cost = 0 WHERE hash(line_id, 'free') % 30 = 0;
UPDATE usage_lines SET account = '', project_id = NULL WHERE hash(line_id, 'blank') % 200 = 0;
UPDATE usage_lines SET invoice_address = E' "Lab" <b>&\\\\\\r\\n2nd floor, 研究棟 '
    WHERE hash(line_id, 'address') % 150 = 0;
INSERT INTO usage_lines
    SELECT * REPLACE (-line_id AS line_id, delivered_at + INTERVAL 400 DAY AS delivered_at)
    FROM usage_lines WHERE hash(line_id, 'again') % 50 = 0;

INSERT INTO account_ledger
    SELECT * REPLACE (-entry_no AS entry_no, '2025-11' AS first_month)
    FROM account_ledger WHERE entry_no % 9 = 1;
INSERT INTO account_exclusions
    SELECT 1000000 + entry_no, account, [{'name': 'OpenShift CPU'}, NULL, {'name': NULL}]
    FROM account_ledger WHERE entry_no % 5 = 1;
INSERT INTO project_exclusions
    SELECT 1000000 + row_number() OVER (ORDER BY project), upper(project), NULL, NULL, true, []
    FROM (SELECT DISTINCT project FROM usage_lines WHERE cluster_name IS NULL)
    WHERE hash(project) % 8 = 0;
INSERT INTO prepay_entries
    SELECT * REPLACE (-2 * amount AS amount, '2025-3' AS entry_month)
    FROM prepay_entries WHERE hash(group_name, entry_month) % 15 = 0;
INSERT INTO prepay_projects
    SELECT 'Shared Research Pool', base_project, '2024-6', '9999-12'
    FROM prepay_projects WHERE hash(base_project) % 10 = 0;
INSERT INTO registry_records VALUES (-1, '{"project": "just a name"}'), (-2, '[]'), (-3, '{}');
INSERT INTO institutions VALUES
    (1001, '', ['qmu.example', NULL], '2020-01', true, NULL, [NULL, 'note']),
    (1002, 'Testing <&> Co', ['test'], '2024-7', NULL, true, NULL);
"""


def write_dirty_copy(source_dir: Path, target_dir: Path) -> str:
    """Copy the tables, nulling about 1 in 40 nullable values and applying ``_EDGE_CASE_SQL``."""
    connection = open_duckdb(str(source_dir))
    for name, columns in TABLES.items():
        for column in sorted(columns.keys() - _NON_NULLABLE_COLUMNS):
            connection.execute(
                f"UPDATE {name} SET {column} = NULL WHERE hash(rowid, '{column}') % 40 = 0"
            )
    connection.execute(_EDGE_CASE_SQL)
    for name in TABLES:
        shuffle_query = f"FROM {name} AS whole_row ORDER BY hash(whole_row)"
        connection.execute(f"COPY ({shuffle_query}) TO '{target_dir / name}.parquet'")
    return str(target_dir)
