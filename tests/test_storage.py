from pathlib import Path
from types import SimpleNamespace

import pytest

from meterbook.errors import BillingError, MissingInputError
from meterbook.functions.months import Months
from meterbook.session import session_settings
from meterbook.storage.monthly import replace_months
from meterbook.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_folder,
    scratch_scope,
)
from meterbook.storage.versioned import VersionedTable
from tests.support import make_df, collect_sorted


def rows(spark, *pairs):
    return make_df(spark, "invoice_month string, value int", pairs)


def make_failing_df(spark):
    error_expr = "int(raise_error(concat('stopped at ', id))) AS value"
    return spark.range(1).selectExpr("'2024-01' AS invoice_month", error_expr)


def test_rerun_overwrites_only_selected_month_partitions(spark, out):
    initial_df = rows(spark, ("2024-01", 1), ("2024-02", 2), ("2024-03", 3))
    replace_months(initial_df, out, Months(("2024-01", "2024-02", "2024-03")))
    written_df = replace_months(
        rows(spark, ("2024-02", 20)), out, Months(("2024-02", "2024-03"))
    )

    assert collect_sorted(written_df) == [("2024-02", 20)]
    table_df = spark.read.parquet(out.path)
    assert collect_sorted(table_df, "invoice_month", "value") == [
        ("2024-01", 1),
        ("2024-02", 20),
    ]
    (backup_dir,) = (Path(out.path) / "_replaced").iterdir()
    assert collect_sorted(spark.read.parquet(str(backup_dir)), "value") == [2, 3]


def test_output_file_count_depends_on_data_not_task_count(spark, out):
    month_expr = "concat('2024-0', id % 2 + 1) AS invoice_month"
    input_df = spark.range(0, 400, 1, 20).selectExpr(month_expr, "id")
    assert (
        len(replace_months(input_df, out, Months(("2024-01", "2024-02"))).inputFiles())
        == 2
    )


def test_failed_write_preserves_existing_partitions(spark, out):
    months = Months(("2024-01",))
    replace_months(rows(spark, ("2024-01", 1)), out, months)
    with pytest.raises(Exception, match="stopped at"):
        replace_months(make_failing_df(spark), out, months)
    assert collect_sorted(spark.read.parquet(out.path), "value") == [1]


def test_replace_and_append_keep_earlier_versions_readable(spark, out):
    table = VersionedTable(out, by_month=True)
    assert table.label() is None
    table.replace(rows(spark, ("2024-01", 1), ("2024-02", 2)), label=0)
    table.append(rows(spark, ("2024-02", 3)), label=1)
    table.replace(rows(spark, ("2024-01", 4)), label=2, parts=["2024-01"])

    assert table.label() == 2
    assert [collect_sorted(table.read(version=n), "value") for n in (1, 2, 3)] == [
        [1, 2],
        [1, 2, 3],
        [2, 3, 4],
    ]
    assert collect_sorted(table.read(["2024-02", "2030-01"]), "value") == [2, 3]
    assert collect_sorted(table.read(["2030-01"]), "value") == []


def test_uncommitted_version_is_never_read(spark, out):
    table = VersionedTable(out)
    with pytest.raises(MissingInputError):
        table.read()
    table.replace(rows(spark, ("2024-01", 1)), label="first")
    with pytest.raises(Exception, match="stopped at"):
        table.replace(make_failing_df(spark), label="second")
    (out / "versions" / "cut-off.draft").write_text('{"label": "sec')

    assert (table.label(), collect_sorted(table.read(), "value")) == ("first", [1])
    table.replace(rows(spark, ("2024-01", 2)), label="second")
    assert (table.latest_version(), collect_sorted(table.read(), "value")) == (2, [2])
    table.append(rows(spark, ("2024-01", 3)), label="third")
    assert collect_sorted(table.read(), "value") == [2, 3]


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_other_files(
    spark, tmp_path
):
    (tmp_path / "kept.txt").write_text("not ours")
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        CHECKPOINT_SETTING: str(tmp_path),
    }
    with session_settings(spark, settings), scratch_scope():
        materialized_df = materialize(rows(spark, ("2024-01", 1)))
        assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
        assert collect_sorted(materialized_df, "value") == [1]
    assert [path.name for path in tmp_path.iterdir()] == ["kept.txt"]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(BillingError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
