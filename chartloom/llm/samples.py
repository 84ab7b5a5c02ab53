"""Bounded, deterministic sampling of labelled rows for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    crc32,
    lit,
    pmod,
    when,
    xxhash64,
)

from chartloom.llm.expressions import text_or_empty


def in_fold(n_folds: int, fold: int) -> Column:
    """Test if the CRC-32 of ``doc_id`` as a string, mod ``n_folds``, is ``fold``; false if null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def bounded_sample(
    df: DataFrame, limit: int, sample_hash: Column, per: str | None = None
) -> DataFrame:
    """Sample at most ``limit`` distinct rows, overall or for each value of the column ``per``.

    Rows are selected by ``sample_hash``, so the sample does not depend on partitioning. A prefilter
    keeps about twice ``limit`` distinct hashes, however many duplicates each has, so only their
    rows are shuffled.
    """
    label = col(per) if per else lit("all")
    n_distinct = lit(1)
    for value, count in (
        df.groupBy(label).agg(approx_count_distinct(sample_hash)).collect()
    ):
        n_distinct = when(label == value, count).otherwise(n_distinct)
    row_number = F.row_number().over(
        Window.partitionBy("_label").orderBy(sample_hash, *df.columns)
    )
    return (
        df.filter(pmod(sample_hash, n_distinct) < 2 * limit)
        .distinct()
        .withColumn("_label", label)
        .withColumn("_place", row_number)
        .filter(col("_place") <= limit)
        .drop("_label", "_place")
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``limit`` documents labelled 0 or 1.

    Null ids and all other labels, including null, are ignored. Duplicate ids are resolved by
    taking the maximum label and the maximum text.
    """
    valid_labels = (
        labels.filter(col(label_col).isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    sampled_labels = bounded_sample(valid_labels, limit, xxhash64("doc_id"))
    return (
        documents.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
