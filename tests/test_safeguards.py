"""Test that invalid inputs or requests leave stored rows unchanged."""

import pyarrow.parquet as pq
import pytest

from chartloom.cdm import jobs
from chartloom.mapping.jobs import mapping_files_load
from tests.support import collect_row_counts

TABLES = ["person", "observation_period"]
STORED_TABLES = [*TABLES, "person_id_map"]


@pytest.fixture
def source(source_of) -> str:
    return source_of(patients=[{}], encounters=[{}])


@pytest.mark.parametrize(
    ("standard", "variant", "table"),
    [
        (
            jobs.cdm_procedure_occurrence,
            jobs.procedures_by_stay,
            "procedure_occurrence",
        ),
        (
            jobs.cdm_condition_occurrence,
            jobs.condition_occurrence_two_maps,
            "condition_occurrence",
        ),
    ],
)
def test_variant_job_returns_same_rows_regardless_of_target(
    spark, source_of, warehouse, standard, variant, table
):
    source = source_of(
        patients=[{}],
        encounters=[{"src": "IP", "end_date": "20230110"}],
        diagnoses=[{"src": "IP", "dx_code": "H25.1"}],
        charge_lines=[{"src": "IP", "svc_date": "20230107", "claim_code": "P1"}],
        code_master=[{"claim_code": "P1", "ins_class": "26", "fee_class": "1"}],
    )
    baseline_df = variant(spark, source)
    assert collect_row_counts(baseline_df, "visit_occurrence_id") == {(1,): 1}
    standard(spark, source, warehouse.root)
    for _ in range(2):
        assert collect_row_counts(
            variant(spark, source, warehouse.root)
        ) == collect_row_counts(baseline_df)
        assert warehouse.read(table).count() == 1
