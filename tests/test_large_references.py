"""Test foreign key checks against a large parent table."""

from chartloom.quality.constraints import foreign_key, orphans
from tests.support import get_executed_plan, collect_row_counts


def test_large_parent_check_shuffles_only_orphan_rows(spark, as_if_large):
    notes = [(1,), (1,), (99_999,), (100_000,), (100_000,), (-1,), (None,)]
    tables = {
        "person": spark.range(200_000).selectExpr("id div 2 AS person_id"),
        "note": spark.createDataFrame(notes, "person_id bigint"),
    }
    report_df = orphans(tables, [foreign_key("note", "person_id", "person")])
    assert collect_row_counts(
        report_df, "checked_rows", "orphan_rows", "orphan_values"
    ) == {(6, 3, 2): 1}
    assert "LeftAnti, BuildRight" in get_executed_plan(report_df)
    assert "hashpartitioning(known" not in get_executed_plan(report_df)
