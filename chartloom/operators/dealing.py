"""Share one shuffle across aggregations whose grouping keys have columns in common."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from chartloom.operators.frames import repartition_by_key
from chartloom.operators.hot_keys import detect_hot_keys


def repartition_and_aggregate(
    df: DataFrame,
    key_columns: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    num_partitions: int | None = None,
) -> DataFrame:
    """Repartition ``df`` by ``key_columns`` and apply ``aggregate``.

    ``aggregate`` must group by a superset of ``key_columns`` and be safe to reapply to its own
    output. It also pre-aggregates hot keys before repartitioning, so no task gets all their rows.
    """
    key_hash = xxhash64(*key_columns)
    if hot_keys := detect_hot_keys(df, key_hash):
        is_hot = key_hash.isin(*hot_keys)
        df = df.filter(~is_hot).unionByName(aggregate(df.filter(is_hot)))
    return aggregate(repartition_by_key(df, num_partitions, *key_columns))
