"""Tests for filtering out IDs that already exist in a large table."""

import pytest

from chartloom.operators import id_sets
from tests.support import get_executed_plan, collect_row_counts

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize(
    ("most_blocks", "shuffled"), [(id_sets.MAX_BLOCKS, False), (2, True)]
)
def test_filter_new_ids_removes_only_existing_ids(
    spark, warehouse, monkeypatch, most_blocks, shuffled
):
    monkeypatch.setattr(id_sets, "MAX_BLOCKS", most_blocks)
    ids = [*range(-20, 40), *range(32_750, 32_790), 2**40, 2**40 + 2, 2**63 - 1]
    existing_rows = [(n,) for n in ids if n % 3] * 2 + [(None,)]
    existing_df = warehouse.replace(
        "have", spark.createDataFrame(existing_rows, "id bigint")
    )
    incoming_df = spark.createDataFrame(
        [(n,) for n in (*ids, 0, 10**6, None)], "id bigint"
    )
    new_ids_df = id_sets.filter_new_ids(incoming_df, existing_df, "id")
    expected = {(n,): 1 for n in ids if n % 3 == 0} | {(0,): 2, (10**6,): 1, (None,): 1}
    assert collect_row_counts(new_ids_df) == expected
    assert ("Exchange hashpartitioning" in get_executed_plan(new_ids_df)) == shuffled
