"""Test that routing and ID assignment parallelism scales with event count, even with a hot key."""

import re

import pytest

from chartloom.cdm.jobs import line_event_id_maps
from chartloom.mapping.jobs import line_domain_events
from chartloom.operators import hot_keys, id_map
from chartloom.runtime.session import get_shuffle_partitions
from tests.support import get_executed_plan, collect_row_counts

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_drug_orders(*order_nos: int) -> list[dict]:
    return [{"order_no": str(n), "fee_class": "3"} for n in order_nos]


def test_routing_keeps_size_based_partitioning_with_hot_key(
    spark, source_of, as_if_skewed
):
    events_df = line_domain_events(
        spark, source_of(charge_lines=make_drug_orders(1, 2, 2, *[3] * 9))
    )
    assert collect_row_counts(events_df, "order_no", "line_count") == {
        (1, 1): 1,
        (2, 2): 1,
        (3, 9): 1,
    }
    assert re.search(
        r"Exchange \w+\(pt.*REPARTITION_BY_NUM", get_executed_plan(events_df)
    )


def test_large_id_map_has_more_buckets_than_shuffle_partitions(
    spark, source_of, warehouse, monkeypatch
):
    monkeypatch.setattr(hot_keys, "BYTES_PER_TASK", 1_000)
    monkeypatch.setattr(id_map, "BYTES_PER_BUCKET", 1_000)
    source = source_of(charge_lines=make_drug_orders(*range(5_000)))
    id_map_df = line_event_id_maps(spark, source, warehouse.root)
    assert collect_row_counts(id_map_df, "order_no", "event_id") == {
        (n, n + 1): 1 for n in range(5_000)
    }
    assert warehouse.buckets("drug_exposure_id_map") > get_shuffle_partitions(spark)
