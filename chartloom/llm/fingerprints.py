"""Weighted MinHash fingerprints via consistent weighted sampling, using only built-in expressions.

For every sample, each term draws r and c from Gamma(2, 1) and b from Uniform(0, 1), seeded by the
term. With t = floor(ln(weight) / r + b), the term that minimizes ln(c) - r (t - b + 1) is selected.
Two weighted sets select the same term and t with probability equal to their generalised Jaccard
similarity: the sum of the minimum weights over the sum of the maximum weights (Ioffe, "Improved
Consistent Sampling, Weighted Minhash and L1 Sketching", 2010).

The minimum value identifies the selected term and t, so each sample is a plain ``min``. Spark
aggregates a document's terms map-side and shuffles only one row per document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    element_at,
    expr,
    get,
    inline,
    inline_outer,
    length,
    lit,
    log,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from chartloom.llm.expressions import bind_once, double_array_literal, text_or_empty

NUM_SAMPLES = 64
DIGITS_PER_SAMPLE = 4
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# One 64-bit hash provides all three draws. The gamma variates come from quantile lookup tables,
# because computing three logarithms per term and sample would dominate the runtime.
_R_BITS, _B_BITS, _C_BITS = 24, 30, 10


def compute_text_fingerprints(
    documents: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = NUM_SAMPLES
) -> DataFrame:
    """Return ``keys`` and a ``fingerprint`` of ``text``, weighting lowercased words by frequency.

    Null text is treated as empty, and text without words as a single term. Rows with the same keys
    and text are deduplicated; null keys are valid. Other columns are ignored, and empty input gives
    empty output. Each text, regardless of length, is counted in one task by sorting its words.
    """
    text = text_or_empty()
    term_counts_df = documents.select(
        *(col(key).alias(f"key{i}") for i, key in enumerate(keys)),
        xxhash64(text).alias("text_hash"),
        _word_counts(text).alias("counts"),
    )
    group_cols = term_counts_df.columns[:-1]
    fingerprints_df = compute_weighted_fingerprints(
        term_counts_df.select(*group_cols, inline_outer("counts")), group_cols, samples
    )
    return fingerprints_df.drop("text_hash").toDF(*keys, "fingerprint")


def compute_weighted_fingerprints(
    terms: DataFrame, keys: Sequence[str], samples: int = NUM_SAMPLES
) -> DataFrame:
    """Return ``keys`` and a ``fingerprint`` per group of (``keys``, ``term``, ``weight``) rows.

    A fingerprint has ``DIGITS_PER_SAMPLE`` hex digits per sample. Rows without a positive weight
    are ignored, and duplicate terms use their maximum weight. Whole-stage code generation applies
    only while the number of samples and keys stays within ``spark.sql.codegen.maxFields``.
    """
    r_quantiles, log_c_quantiles = _build_quantile_tables()
    lookup_tables = struct(
        double_array_literal(r_quantiles).alias("_r"),
        double_array_literal(log_c_quantiles).alias("_log_c"),
    )
    seeded_df = terms.filter(col("weight") > 0).select(
        *keys, xxhash64("term").alias("_seed"), log("weight").alias("_log_weight")
    )
    # Emit the lookup tables from a generator so they appear in the plan once, not once per use.
    min_hashes_df = (
        seeded_df.select("*", inline(array(lookup_tables)))
        .groupBy(*keys)
        .agg(
            array(
                *(
                    F.min(_sample_hash_value(sample_idx))
                    for sample_idx in range(samples)
                )
            ).alias("_least")
        )
    )
    hex_digits = transform(
        "_least",
        lambda value: lpad(F.hex(xxhash64(value)), 16, "0")[1:DIGITS_PER_SAMPLE],
    )
    return min_hashes_df.select(
        *keys, lower(array_join(hex_digits, "")).alias("fingerprint")
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the similarity of two fingerprints as the fraction of matching samples."""
    sample_pattern = lit("." * DIGITS_PER_SAMPLE)
    matches = zip_with(
        regexp_extract_all(left, sample_pattern, 0),
        regexp_extract_all(right, sample_pattern, 0),
        lambda x, y: x == y,
    )
    return size(array_remove(matches, False)) * DIGITS_PER_SAMPLE / length(left)


def _word_counts(text: Column) -> Column:
    """Return an array of (term, weight), counted by sorting within the row to avoid a shuffle."""

    def run_length_encode(terms: Column) -> Column:
        run_ends = F.filter(
            sequence(lit(1), size(terms)),
            lambda end: ~element_at(terms, end).eqNullSafe(get(terms, end)),
        )
        return bind_once(
            run_ends,
            lambda ends: transform(
                ends,
                lambda end, i: struct(
                    element_at(terms, end).alias("term"),
                    (end - coalesce(get(ends, i - 1), lit(0))).alias("weight"),
                ),
            ),
        )

    words = bind_once(
        regexp_extract_all(lower(text), lit(WORD_PATTERN), 0),
        lambda matches: when(size(matches) > 0, matches).otherwise(array(text)),
    )
    return bind_once(
        sort_array(transform(words, lambda word: xxhash64(word))), run_length_encode
    )


def _sample_hash_value(sample_idx: int) -> Column:
    bits = f"xxhash64(_seed ^ {sample_idx}L)"
    r = f"_r[int(sqrt(shiftrightunsigned({bits}, {_B_BITS + _C_BITS})))]"
    b = f"((shiftright({bits}, {_C_BITS}) & {2**_B_BITS - 1}) * {2.0**-_B_BITS}D)"
    log_c = f"_log_c[int({bits} & {2**_C_BITS - 1})]"
    return expr(f"{log_c} - {r} * (floor(_log_weight / {r} + {b}) - {b} + 1)")


@cache
def _build_quantile_tables() -> tuple[list[float], list[float]]:
    """Build quantile tables for r, indexed by the square root of a uniform draw, and for ln(c).

    The ln(c) table is indexed by the draw itself. The square root gives the highest resolution to
    large values of r, which tend to produce the minimum in long texts.
    """
    r_bins, c_bins = 2 ** (_R_BITS // 2), 2**_C_BITS
    return (
        [_gamma_inverse_survival((i**2 + i + 0.5) / r_bins**2) for i in range(r_bins)],
        [math.log(_gamma_inverse_survival((i + 0.5) / c_bins)) for i in range(c_bins)],
    )


def _gamma_inverse_survival(probability: float) -> float:
    """Solve (1 + x) exp(-x) = probability by Newton's method."""
    x = 1 - math.log(probability)
    for _ in range(20):
        x -= (x - math.log1p(x) + math.log(probability)) * (1 + x) / x
    return x
