"""Record scalar run metrics, such as model accuracy, for comparison across runs."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql.functions import current_timestamp

from chartloom.operators.frames import create_literal_df
from chartloom.sources.warehouse import Warehouse

RUN_METRICS_TABLE = "run_figures"

log = logging.getLogger(__name__)


def report_metrics(
    warehouse: Warehouse, job: str, metrics: Mapping[str, float | None]
) -> None:
    """Log the metrics and append them to the ``run_figures`` table."""
    log.info(
        "%s: %s", job, ", ".join(f"{name} {value}" for name, value in metrics.items())
    )
    rows = [
        {"job": job, "figure": name, "value": value} for name, value in metrics.items()
    ]
    metrics_df = create_literal_df(
        warehouse.spark, rows, "job string, figure string, value double"
    )
    warehouse.append(
        RUN_METRICS_TABLE, metrics_df.withColumn("measured_at", current_timestamp())
    )
