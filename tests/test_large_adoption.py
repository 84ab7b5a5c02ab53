"""Test conflict detection when importing a large ID map."""

import pytest

from chartloom.cdm.ids import PERSON_IDS
from chartloom.operators.repeats import split_by_repeats
from chartloom.plans import adoption
from tests.support import collect_row_counts


def test_shuffles_full_rows_only_for_potentially_conflicting_keys(
    spark, warehouse, as_if_large, monkeypatch
):
    candidate_counts = []

    def split_spy(df, key_hash):
        unique_df, candidates_df = split_by_repeats(df, key_hash)
        candidate_counts.append(candidates_df.count())
        return unique_df, candidates_df

    monkeypatch.setattr(adoption, "split_by_repeats", split_spy)
    id_map_df = spark.createDataFrame(
        [("A", 1), (" A", 2), ("B", 3)], "pt string, person_id bigint"
    )
    with pytest.raises(adoption.IdMapValidationError) as exc_info:
        adoption.import_id_maps(warehouse, {PERSON_IDS: id_map_df})
    assert collect_row_counts(exc_info.value.faults, "fault", "count") == {
        ("key_with_several_ids", 2): 1
    }
    assert candidate_counts == [2]
