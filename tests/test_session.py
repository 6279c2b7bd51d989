from threading import Barrier

import pytest

from meterbook.session import run_concurrently, session_settings


def test_settings_are_restored_even_after_an_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.meterbook.unsetBefore": "x",
    }
    with pytest.raises(KeyError), session_settings(spark, overrides):
        assert {key: spark.conf.get(key) for key in overrides} == overrides
        raise KeyError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_jobs_run_concurrently_and_inherit_local_properties(spark):
    barrier = Barrier(2, timeout=30)
    sc = spark.sparkContext

    def job():
        barrier.wait()
        return sc.getLocalProperty("spark.job.description")

    sc.setJobDescription("closing")
    try:
        assert run_concurrently(spark, job, job) == ["closing", "closing"]
    finally:
        sc.setJobDescription(None)


def test_exception_propagates_after_other_jobs_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
