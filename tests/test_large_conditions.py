"""Test that deduplicating a large diagnoses table compares only rows with duplicate keys."""

from chartloom.cdm import conditions
from chartloom.cdm.conversion import CdmBuilder
from chartloom.operators.repeats import split_by_repeats
from chartloom.sources.extract import Extract
from tests.support import LATE_TIMESTAMP, collect_row_counts


def test_unique_diagnosis_skips_deduplication(
    spark, source_of, warehouse, as_if_large, monkeypatch
):
    candidate_counts = []

    def split_spy(df, key_hash):
        unique_df, candidates_df = split_by_repeats(df, key_hash)
        candidate_counts.append(candidates_df.count())
        return unique_df, candidates_df

    monkeypatch.setattr(conditions, "split_by_repeats", split_spy)
    diagnoses = [
        {"dx_code": "H25.1", "row_i": "1"},
        {
            "dx_code": " h25.1",
            "row_i": "0",
            "svc_date": "2023-01-05",
            "entered_at": LATE_TIMESTAMP,
        },
        {"dx_code": "H40", "row_i": "1"},
    ]
    extract = Extract.at(
        spark, source_of(patients=[{}], encounters=[{}], diagnoses=diagnoses)
    )
    table = "condition_occurrence"
    conditions_df = CdmBuilder.for_tables(extract, warehouse, [table]).rows(table)
    actual = collect_row_counts(
        conditions_df, "condition_source_value", "person_id", "visit_occurrence_id"
    )
    assert actual == {("h25.1", 1, 1): 1, ("H40", 1, 1): 1}
    assert candidate_counts == [2]
