"""Predict domains for unmapped codes with a model trained on names in the national claim map.

The model is a naive Bayes classifier over the words in a name. It trains in one pass, and words
such as "tablet" or "scan" carry nearly all the signal. Word counts stay in a DataFrame that is
joined to the tokenized names, so the vocabulary size does not need to be capped.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_position,
    avg,
    col,
    count_if,
    element_at,
    exp,
    explode,
    explode_outer,
    lit,
    log,
    lower,
    regexp_extract_all,
    struct,
    when,
)

from chartloom.functions.amounts import null_to_zero
from chartloom.operators.frames import union_all
from chartloom.operators.hot_keys import salted_lookup_join
from chartloom.runtime.scratch import materialize
from chartloom.sources.records import has

TRAIN = "train"
TEST = "test"
UNMAPPED = "unmapped"
# Every fifth line of the claim map is held out to measure accuracy.
TEST_SPLIT_MODULUS = 5


def build_examples(claim_targets: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per code with its ``name``, ``data_role`` and, if mapped, ``known_domain``."""
    charged_codes = lines.filter(has("code")).select("code", "item_name").distinct()
    first_row = F.min(when(has("line_no"), struct("line_no", "name", "domain")))
    role = when(first_row.isNull(), UNMAPPED).when(
        first_row["line_no"] % TEST_SPLIT_MODULUS == 0, TEST
    )
    return (
        union_all([claim_targets, charged_codes])
        .groupBy("code")
        .agg(
            when(first_row.isNull(), F.max("item_name"))
            .otherwise(first_row["name"])
            .alias("name"),
            role.otherwise(TRAIN).alias("data_role"),
            first_row["domain"].alias("known_domain"),
        )
    )


def _words() -> Column:
    return array_distinct(regexp_extract_all(lower("name"), lit(r"[\p{L}\p{N}]+"), 0))


def _compute_word_log_probs(train_df: DataFrame, domains: list[str]) -> DataFrame:
    """Return each ``word`` with its Laplace-smoothed log probability per domain in ``evidence``."""
    domain_counts = array(
        *(count_if(col("known_domain") == domain) for domain in domains)
    )
    word_counts = materialize(
        train_df.select("known_domain", explode(_words()).alias("word"))
        .groupBy("word")
        .agg(domain_counts.alias("names"))
    )
    smoothed = [col("names")[i] + 1 for i in range(len(domains))]
    totals = word_counts.agg(*map(F.sum, smoothed)).first()
    log_probs = array(
        *(log(count / lit(total)) for count, total in zip(smoothed, totals))
    )
    # Decimal sums are order-independent, so identical names get identical predictions.
    return word_counts.select(
        "word", log_probs.cast("array<decimal(12, 9)>").alias("evidence")
    )


def predict_domains(examples: DataFrame) -> DataFrame:
    """Fit on the training split, then add ``predicted_domain`` and ``confidence`` to every row."""
    train_df = examples.filter(col("data_role") == TRAIN)
    class_counts = dict(sorted(train_df.groupBy("known_domain").count().collect()))
    if not class_counts:
        return examples.withColumns(
            {"predicted_domain": lit(None).cast("string"), "confidence": lit(0.0)}
        )
    tokens = examples.withColumn("word", explode_outer(_words()))
    scores = (
        null_to_zero(F.sum(col("evidence")[i])).cast("double") + math.log(class_count)
        for i, class_count in enumerate(class_counts.values())
    )
    scored_df = (
        salted_lookup_join(
            tokens,
            _compute_word_log_probs(train_df, list(class_counts)),
            ["word"],
            keys_like=tokens,
        )
        .groupBy(*examples.columns)
        .agg(array(*scores).alias("scores"))
    )
    max_score = array_max("scores")
    prediction = element_at(
        lit(list(class_counts)), array_position("scores", max_score).cast("int")
    )
    normalizer = aggregate(
        "scores", lit(0.0), lambda acc, score: acc + exp(score - max_score)
    )
    return scored_df.select(
        *examples.columns,
        prediction.alias("predicted_domain"),
        (1 / normalizer).alias("confidence"),
    )


def compute_test_accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy on the test split, or None if the split is empty."""
    is_correct = (col("predicted_domain") == col("known_domain")).cast("int")
    return predictions.filter(col("data_role") == TEST).agg(avg(is_correct)).first()[0]
