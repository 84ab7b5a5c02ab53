"""Test the physical plans Spark would use for the largest tables at scale."""

import re

import pytest

from chartloom.billing.jobs import (
    cost_allocation,
    inpatient_line_stays,
    patient_unpaid_balances,
)
from chartloom.cdm.conversion import CdmBuilder
from chartloom.cdm.jobs import lab_measurements, outpatient_visits
from chartloom.curation.jobs import mapping_coverage
from chartloom.mapping.jobs import code_domain_routes, line_domain_events
from tests.support import get_executed_plan

UNSCALABLE_PLAN_PATTERN = (
    "SinglePartition|CartesianProduct|NestedLoopJoin|EvalPython|InPandas"
)


@pytest.mark.parametrize(
    "job",
    [
        cost_allocation,
        inpatient_line_stays,
        patient_unpaid_balances,
        lab_measurements,
        line_domain_events,
        outpatient_visits,
    ],
)
def test_plan_has_no_unscalable_operators(spark, odd_source, as_if_large, job):
    assert not re.search(
        UNSCALABLE_PLAN_PATTERN, get_executed_plan(job(spark, odd_source))
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (code_domain_routes, "src claim_code"),
        (mapping_coverage, "pt src svc_date serial_no order_no claim_code fee_class"),
    ],
)
def test_lines_are_scanned_once_with_column_pruning(
    spark, odd_source, configure, job, columns
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_executed_plan(job(spark, odd_source))
    (scan,) = (line for line in plan.splitlines() if "charge_lines.parquet" in line)
    assert re.findall(r"(\w+):string", scan.split("ReadSchema")[1]) == columns.split()
    assert "StringContains(src,OP)" in scan


def test_salted_joins_do_not_multiply_scans(
    odd_extract, warehouse, as_if_skewed, configure
):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.exchange.reuse": "false",
        }
    )
    # Table -> (column unique to its main input, maximum number of scans of that input).
    scan_limits = {
        "cost": ("non_covered", 2),
        "measurement": ("map_index", 2),
        "note": ("body", 1),
        "condition_occurrence": ("dx_code", 1),
        "drug_exposure": ("days_supply", 1),
    }
    builder = CdmBuilder.for_tables(odd_extract, warehouse, scan_limits)
    for table, (column, max_scans) in scan_limits.items():
        plan = get_executed_plan(builder.rows(table))
        assert "_salt" in plan and not re.search(UNSCALABLE_PLAN_PATTERN, plan), table
        assert (
            1 <= len(re.findall(rf"ReadSchema: .*\b{column}:", plan)) <= max_scans
        ), table


def test_routing_shuffles_lines_once(spark, odd_source):
    plan = get_executed_plan(line_domain_events(spark, odd_source))
    assert len(re.findall(r"Exchange hashpartitioning\(pt", plan)) == 1


def test_device_runs_are_shuffled_before_unpivoting_items(spark, odd_source):
    plan = get_executed_plan(lab_measurements(spark, odd_source))
    (shuffle,) = re.findall(r"Exchange hashpartitioning\(pt.*", plan)
    assert "item_no" not in shuffle
