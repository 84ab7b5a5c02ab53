"""Test load aggregations that share a shuffle with the downstream step."""

import re

from chartloom.billing.jobs import cost_allocation
from chartloom.cdm.jobs import outpatient_visits
from tests.support import get_executed_plan, collect_row_counts


def test_class_amounts_are_summed_in_bill_level_shuffle(spark, odd_source, as_if_large):
    plan = get_executed_plan(cost_allocation(spark, odd_source))
    assert re.search(
        r"Aggregate\(keys=\[[^\]]*serial_no#\d+\], functions=\[.*amount", plan
    )
    assert not re.search(r"Aggregate\(keys=\[[^\]]*non_covered", plan)


def test_registrations_are_shuffled_once(spark, odd_source, as_if_large):
    assert (
        get_executed_plan(outpatient_visits(spark, odd_source)).count("Exchange") == 1
    )


def test_hot_key_registrations_are_preaggregated(spark, source_of, as_if_skewed):
    visit_kinds = {"A": "NENNEN", "B": "NE"}
    encounters = [
        {"pt": pt, "visit_kind": kind} for pt in visit_kinds for kind in visit_kinds[pt]
    ]
    visits_df = outpatient_visits(spark, source_of(encounters=encounters))
    expected = {("A", "E,E,N,N,N,N", 6): 1, ("B", "E,N", 2): 1}
    assert (
        collect_row_counts(visits_df, "pt", "visit_source_value", "registration_count")
        == expected
    )
    assert "Aggregate" in get_executed_plan(visits_df).split("REPARTITION_BY_NUM")[1]
