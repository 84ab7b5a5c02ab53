"""Tests for each constraint type, using tables with known violation counts."""

from pathlib import Path

from chartloom.model.layout import TableSchema
from chartloom.model.vocabulary import DOMAIN
from chartloom.quality.constraints import count_violations
from chartloom.quality.jobs import cdm_constraint_report

SAMPLE_LAYOUT = TableSchema.of(
    "sample", "sample_id* person_id* domain_id sample_source_value"
)


def test_counts_violations_per_rule(spark):
    samples = [
        (1, 1, "Drug", "눈" * 50),
        (1, 2, "drug", "x" * 51),
        (1, None, None, None),
        *(
            (sample_id, 1, "Drug", "")
            for sample_id in (0, 63, 64, 65, -1, -65, 2**62, 2**62, None, None)
        ),
    ]
    tables = {
        "sample": spark.createDataFrame(samples, SAMPLE_LAYOUT.schema),
        "person": spark.createDataFrame([(1,), (1,), (None,)], "person_id bigint"),
        "domain": spark.createDataFrame(
            [("Drug", "a", 1), ("Drug", "b", 2)], DOMAIN.schema
        ),
    }
    report = {
        row[:3]: row[3]
        for row in count_violations(tables, [SAMPLE_LAYOUT, DOMAIN]).collect()
    }
    assert {rule: count for rule, count in report.items() if count} == {
        ("sample", "sample_id", "not_null"): 2,
        ("sample", "sample_id", "primary_key"): 3,
        ("sample", "person_id", "not_null"): 1,
        ("sample", "person_id", "foreign_key"): 1,
        ("sample", "domain_id", "foreign_key"): 1,
        ("sample", "sample_source_value", "length"): 1,
        ("domain", "domain_id", "primary_key"): 1,
    }
    assert len(report) == 13


def test_dry_run_checks_all_foreign_keys_and_leaves_no_temp_files(spark, source_of):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/*"))
    report_df = cdm_constraint_report(spark, source_of(patients=[{}]))
    assert report_df.filter("rule = 'foreign_key'").count() == 114
    assert set(checkpoint_dir.glob("*/*")) == paths_before
