"""Tests that a multi-table draft computes shared keys only once."""

from chartloom.cdm.conversion import CdmBuilder, get_required_id_maps
from chartloom.sources.extract import Extract
from tests.support import collect_row_counts


def test_materialized_shared_keys_avoid_rescanning_source_tables(
    spark, source_of, as_if_large
):
    source = source_of(
        patients=[{}], encounters=[{}], charge_lines=[{"fee_class": "3", "doctor": "d"}]
    )
    draft = CdmBuilder.draft(
        Extract.at(spark, source), get_required_id_maps(["drug_exposure"])
    )
    lazy_df, materialized_df = (
        builder.rows("drug_exposure") for builder in (draft, draft.with_written_keys())
    )
    foreign_keys = ("person_id", "provider_id", "visit_occurrence_id.src")
    assert (
        collect_row_counts(materialized_df, *foreign_keys)
        == collect_row_counts(lazy_df, *foreign_keys)
        == {("A", "d", "OP"): 1}
    )
    for name in ("patients.parquet", "encounters.parquet", "diagnoses.parquet"):
        assert any(name in path for path in lazy_df.inputFiles())
        assert not any(name in path for path in materialized_df.inputFiles())
