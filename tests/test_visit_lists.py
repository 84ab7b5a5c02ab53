"""Visit lists resolve person and visit IDs in one shuffle and give the same IDs as the visit map."""

import re
from dataclasses import replace

import pytest

from chartloom.cdm.conversion import CdmBuilder
from chartloom.model.tables import CDM_TABLES
from tests.support import get_executed_plan, collect_row_counts

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_events_persons_and_visits_are_each_shuffled_once(odd_extract, warehouse):
    drug_exposure_df = CdmBuilder.for_tables(
        odd_extract, warehouse, ["drug_exposure"]
    ).rows("drug_exposure")
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(pt", get_executed_plan(drug_exposure_df)
            )
        )
        == 3
    )


def test_visit_lists_and_visit_map_produce_same_measurements(
    odd_extract, warehouse, as_if_skewed
):
    builder_with_lists = CdmBuilder.for_tables(odd_extract, warehouse, ["measurement"])
    assert builder_with_lists.visit_lists is not None
    counts_from_lists, counts_from_map = (
        collect_row_counts(
            CDM_TABLES["measurement"].conform(builder.rows("measurement"))
        )
        for builder in (
            builder_with_lists,
            replace(builder_with_lists, visit_lists=None),
        )
    )
    assert counts_from_lists and counts_from_lists == counts_from_map
