"""Tests for approximate jobs: estimates against exact values, and models on held-out data."""

import pyarrow.parquet as pq
import pytest

from chartloom.analytics import sql
from chartloom.curation.jobs import code_domain_classifier
from chartloom.curation.sql import CLASSIFIER_EXAMPLES
from chartloom.sources.figures import RUN_METRICS_TABLE
from tests.support import (
    assert_matches_sql,
    make_reference_file_rows,
    collect_row_counts,
)

SOURCES = ["odd_source", "sample_source", "empty_source"]


@pytest.mark.parametrize("source", SOURCES)
def test_classifier_scores_every_code_and_meets_accuracy_threshold(
    spark, request, warehouse, source
):
    source = request.getfixturevalue(source)
    predictions_df = code_domain_classifier(spark, source, warehouse.root)
    assert_matches_sql(
        predictions_df.select(predictions_df.columns[:3]), source, CLASSIFIER_EXAMPLES
    )

    rows = predictions_df.collect()
    train_labels = [row.known_domain for row in rows if row.data_role == "train"]
    assert all(
        row.predicted_domain in set(train_labels) and 0 <= row.confidence <= 1
        for row in rows
    )
    if len(train_labels) >= 1_000:
        test_rows = [row for row in rows if row.data_role == "test"]
        is_correct = [row.predicted_domain == row.known_domain for row in test_rows]
        assert sum(is_correct) / len(is_correct) >= 0.75
        assert warehouse.read(RUN_METRICS_TABLE).first().value == pytest.approx(
            sum(is_correct) / len(is_correct)
        )


def test_classifier_excludes_held_out_rows_from_training(spark, source_of):
    header = "LOCAL_CD1\tLOCAL_CD1_NM\tTARGET_DOMAIN_ID\tTARGET_CONCEPT_ID_1"
    mapped = [
        "A\tred tablet\tDrug",
        "B\t\tDrug",
        "C\ttablet\tDrug",
        "HELD\tlens\tDevice",
    ]
    lines = make_reference_file_rows(
        "mapping/claim_map.tsv", header, *(f"{row}\t1" for row in mapped)
    )
    unmapped = [{"claim_code": "new", "item_name": "lens"}]
    source = source_of(reference_files=lines, charge_lines=unmapped)
    assert collect_row_counts(
        code_domain_classifier(spark, source), "predicted_domain"
    ) == {("Drug",): 5}


def test_classifier_uses_tokens_that_occur_in_only_one_training_name(spark, source_of):
    header = "LOCAL_CD1\tLOCAL_CD1_NM\tTARGET_DOMAIN_ID\tTARGET_CONCEPT_ID_1"
    lines = make_reference_file_rows(
        "mapping/claim_map.tsv", header, "A\ttablet\tDrug\t1", "B\tlens\tDevice\t1"
    )
    names = {"C": "Toric lens", "D": "Small tablet"}
    unmapped = [{"claim_code": code, "item_name": name} for code, name in names.items()]
    predictions_df = code_domain_classifier(
        spark, source_of(reference_files=lines, charge_lines=unmapped)
    )
    predictions = {
        row.code: (row.predicted_domain, row.confidence)
        for row in predictions_df.collect()
    }
    assert predictions["C"] == ("Device", pytest.approx(2 / 3))
    assert predictions["D"] == ("Drug", pytest.approx(2 / 3))
