"""Run a sequence of stages with checkpoints, so that a rerun resumes where the last run stopped."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from chartloom.runtime.filesystem import SharedPath
from chartloom.runtime.scratch import new_temporary_folder, temporary_tables
from chartloom.runtime.steps import step
from chartloom.sources.warehouse import Warehouse

Stage = tuple[str, Callable[[DataFrame], DataFrame]]

_ORIGIN_LABEL = "origin of the stages"


def run_stages(
    df: DataFrame,
    stages: Sequence[Stage],
    target: Warehouse,
    output_tables: Mapping[str, str],
    origin: str,
) -> None:
    """Run ``stages`` in order on ``df``, passing each stage's persisted output to the next.

    ``output_tables`` maps stage names to tables in ``target``. All other stages write to the shared
    scratch folder, and their output is deleted once the next stage's is persisted. Completed stages
    are recorded in ``target``, and a rerun resumes after the last one whose output still exists. A
    rerun does not delete the scratch output it resumed from, because it did not create it.

    Raises:
        ValueError: If ``target`` was started with a different ``origin`` (the input identifier).
        StepFailed: On the first stage that fails, with that stage's name.
    """
    spark = target.spark
    if target.labels().get(_ORIGIN_LABEL, origin) != origin:
        raise ValueError(
            f"{target.root} holds the results of other input; choose a new target"
        )
    for index in reversed(range(len(stages))):
        if (
            checkpoint_df := _read_stage_result(target, stages[index][0], output_tables)
        ) is not None:
            df, stages = checkpoint_df, stages[index + 1 :]
            break

    previous_scratch_dir = None
    for name, stage in stages:
        scratch_dir = (
            None if name in output_tables else new_temporary_folder(spark, name)
        )
        with step(name), temporary_tables(spark), target.transaction() as txn:
            txn.label(_ORIGIN_LABEL, origin)
            if scratch_dir is None:
                txn.replace(output_tables[name], stage(df))
            else:
                stage(df).write.parquet(scratch_dir)
                txn.label(_stage_label(name), scratch_dir)
        if previous_scratch_dir is not None:
            SharedPath(spark, previous_scratch_dir).remove()
        df = _read_stage_result(target, name, output_tables)
        previous_scratch_dir = scratch_dir


def _read_stage_result(
    target: Warehouse, name: str, output_tables: Mapping[str, str]
) -> DataFrame | None:
    if name in output_tables:
        return target.find(output_tables[name])
    folder = target.labels().get(_stage_label(name))
    if folder is None or not SharedPath(target.spark, folder).exists():
        return None
    return target.spark.read.parquet(folder)


def _stage_label(name: str) -> str:
    return f"result of stage {name}"
