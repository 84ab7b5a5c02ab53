"""Test text statistics, lasso optimality conditions, held-out rule accuracy and sampling."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, least, lit, xxhash64

from chartloom.llm.jobs import quality_scores
from chartloom.llm.lasso import fit_lasso_logistic, probability
from chartloom.llm.quality import STATISTICS, with_statistics
from chartloom.llm.rule_ensemble import fit_rule_ensemble
from chartloom.llm.samples import bounded_sample, in_fold, sample_labelled_texts
from tests.llm.support import create_documents_df, create_df
from tests.support import collect_row_counts


def test_statistics_are_computed_per_document(spark):
    texts = ["Go go 42!\nééé ab\nééé ab\nééé", "ééé", None, ""]
    single_batch_df = (
        create_documents_df(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    )
    multiline, single_word, *empty_rows = with_statistics(single_batch_df).collect()
    assert {name: multiline[name] for name in STATISTICS} == pytest.approx(
        {
            "n_words": 8,
            "mean_word_length": 19 / 8,
            "short_word_share": 1,
            "stutter_share": 1 / 8,
            "repeated_word_share": 4 / 8,
            "repeated_trigram_share": 1 / 6,
            "repeated_line_share": 1 / 4,
            "upper_share": 1 / 27,
            "digit_share": 2 / 27,
            "punctuation_share": 0,
            "symbol_share": 1 / 27,
            "line_break_share": 3 / 27,
        }
    )
    assert single_word.stutter_share == single_word.repeated_word_share == 0
    assert {row[name] for row in empty_rows for name in STATISTICS} == {0}


@pytest.mark.parametrize("nonnegative", [False, True])
def test_lasso_is_optimal_and_excludes_noise_features(nonnegative):
    rng = np.random.default_rng(7)
    matrix = rng.random((3_000, 30)) < 0.3
    labels = rng.random(3_000) < probability(matrix[:, :3] @ [3.0, 2.0, -2.0] - 1)
    features = [np.flatnonzero(column) for column in matrix.T]
    intercept, weights = fit_lasso_logistic(features, labels, 45, nonnegative)

    gradient = (labels - probability(intercept + matrix @ weights)) @ matrix
    assert np.flatnonzero(weights).tolist() == ([0, 1] if nonnegative else [0, 1, 2])
    assert gradient[weights != 0] == pytest.approx(
        45 * np.sign(weights[weights != 0]), rel=0.05
    )


def test_sparse_rule_ensemble_recovers_conjunction_on_held_out_rows(spark):
    values = np.random.default_rng(8).random((4, 3_000))
    labels = ((values[0] > 0.5) & (values[1] <= 0.4) | (values[2] > 0.9)).astype(int)
    model = fit_rule_ensemble(dict(zip("abcd", values[:, :2_000])), labels[:2_000])
    held_out_df = spark.createDataFrame(pa.table(dict(zip("abcd", values[:, 2_000:]))))
    scores = np.array(held_out_df.select(model.score()).collect()).ravel()
    assert ((scores >= 0.5) == labels[2_000:]).mean() > 0.98
    assert len(model.weights) < 25 and " and " in str(model)


def test_held_out_labels_are_excluded_from_training(spark, corpus_of):
    held_out = spark.range(200).toDF("doc_id").filter(in_fold(5, 0)).collect()
    source = corpus_of(
        documents=[(doc_id, f"text {doc_id}") for doc_id in range(200)],
        labels=[(row.doc_id, 1, 1) for row in held_out],
    )
    assert collect_row_counts(quality_scores(spark, source), "score") == {(0.5,): 200}


def test_sample_is_bounded_per_label_and_independent_of_partitioning(spark):
    df = spark.range(5_000).withColumn("rare", col("id") < 7)
    samples = [
        bounded_sample(df.repartition(n), 100, xxhash64("id"), "rare") for n in (1, 5)
    ]
    assert collect_row_counts(samples[0]) == collect_row_counts(samples[1])
    assert collect_row_counts(samples[0], "rare") == {(False,): 100, (True,): 7}


def test_heavy_duplication_does_not_shrink_sample(spark):
    df = spark.range(100_000).select(least("id", lit(300)).alias("id"))
    assert bounded_sample(df, 100, xxhash64("id")).count() == 100


def test_duplicate_ids_resolve_to_max_label_and_text(spark):
    texts_df = create_df(
        spark, "documents", [(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d")]
    )
    labels_df = create_df(
        spark, "labels", [(1, 0), (1, 1), (2, 0), (3, None), (3, 7), (None, 1), (4, 1)]
    )
    sample_df = sample_labelled_texts(texts_df, labels_df, "quality", 10)
    assert collect_row_counts(sample_df, "doc_id", "text", "label") == {
        (1, "b", 1): 1,
        (2, "", 0): 1,
    }
