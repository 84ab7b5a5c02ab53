"""Test scratch storage, step execution and shuffle partition sizing."""

import logging
import threading
import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from chartloom.runtime.scratch import materialize, get_shared_folder, temporary_tables
from chartloom.runtime.session import configure_shuffle_partitions
from chartloom.runtime.steps import (
    CONCURRENCY_SETTING,
    StepFailedError,
    run_for_each,
    run_steps,
)


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert get_first_input_file(materialize(spark.range(1))).is_relative_to(
        checkpoint_dir
    )


def test_cluster_never_falls_back_to_local_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_temporary_tables_removes_only_tables_written_in_scope(spark):
    outer_file = get_first_input_file(materialize(spark.range(1)))
    with temporary_tables(spark):
        inner_file = run_steps(
            spark, {"a": lambda: get_first_input_file(materialize(spark.range(1)))}
        )["a"]
        assert inner_file.exists()
    assert outer_file.exists() and not inner_file.exists()


def test_step_failure_skips_pending_steps(spark, configure, caplog):
    configure({CONCURRENCY_SETTING: "1"})
    started_steps = []

    def run_step(name: str) -> None:
        started_steps.append(name)
        if name == "second":
            raise OSError("disk full")

    with caplog.at_level(logging.INFO, "chartloom"), pytest.raises(
        StepFailedError
    ) as exc_info:
        run_for_each(spark, ["first", "second", "third"], run_step)
    assert started_steps == ["first", "second"]
    assert exc_info.value.step == "second" and isinstance(
        exc_info.value.__cause__, OSError
    )
    assert "first took" in caplog.text


def test_step_failure_cancels_concurrent_steps_without_committing(spark, warehouse):
    all_started = threading.Barrier(3, timeout=60)
    slow_step_done = threading.Event()

    def slow_step() -> None:
        slow_df = spark.range(0, 10**13, 1, 1).selectExpr(
            "max(xxhash64(id)) AS greatest"
        )
        all_started.wait()
        try:
            run_steps(spark, {"nested": lambda: warehouse.replace("slow", slow_df)})
        finally:
            slow_step_done.set()

    def uncommitted_step() -> None:
        with warehouse.transaction() as txn:
            txn.replace("quick", spark.range(1))
            all_started.wait()
            slow_step_done.wait(60)

    def failing_step() -> None:
        all_started.wait()
        time.sleep(1)
        raise OSError("disk full")

    with pytest.raises(StepFailedError, match="failing"):
        run_steps(
            spark,
            {"slow": slow_step, "quick": uncommitted_step, "failing": failing_step},
        )
    assert warehouse.tables() == []


def test_shuffle_partitions_scale_with_input_unless_explicitly_set(spark):
    session = spark.newSession()
    configure_shuffle_partitions(session, 1 << 40)
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"
    session.conf.unset("spark.sql.shuffle.partitions")
    configure_shuffle_partitions(session, 1 << 40)
    assert session.conf.get("spark.sql.shuffle.partitions") == "16384"
