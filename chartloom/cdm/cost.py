"""Build the cost table by joining charge line amounts to the clinical events derived from them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from chartloom.billing.allocation import allocate_costs, aggregate_receipts_by_unit
from chartloom.cdm.ids import EVENT_IDS
from chartloom.model import concepts
from chartloom.operators.frames import union_all
from chartloom.operators.hot_keys import salted_lookup_join, estimate_num_partitions
from chartloom.sources.extract import CARE_SETTINGS
from chartloom.sources.records import LINE_KEY

# Labels used on the hospital's bills for lines that are and are not covered by insurance.
COVERED_LABEL = "급여"
NON_COVERED_LABEL = "비급여"

COST_EVENT_KEY = ("cost_domain_id", "cost_event_id")
COST_ORDER = (*COST_EVENT_KEY, "total_cost", "revenue_code_source_value")


def costs(
    lines: DataFrame,
    events: Mapping[str, DataFrame],
    receipts: DataFrame | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Build one cost row for each line with a nonzero amount and each domain with a matching event.

    ``events`` maps each domain to its events with IDs. Only the first event per line key is
    charged, so a code that maps to several concepts is counted once. A key present in two domains
    is charged in both; see ``billing.reports.find_misrouted_amounts``. If ``receipts`` is given,
    lines with a billing unit are also allocated their share of its charges and payments. Hot keys
    are detected in ``keys_like``, which defaults to ``lines``.
    """
    first_events = union_all(
        df.withColumnRenamed("event_date", "svc_date")
        .filter((col("map_index") == 1) & col("src").isin(*CARE_SETTINGS))
        .select(
            *LINE_KEY,
            lit(domain).alias("cost_domain_id"),
            col(EVENT_IDS[domain].id_column).alias("cost_event_id"),
        )
        for domain, df in events.items()
    )
    coverage_label = when(col("non_covered"), NON_COVERED_LABEL).otherwise(
        COVERED_LABEL
    )
    charged_lines = lines.filter(col("amount") != 0)
    num_partitions = estimate_num_partitions(*events.values())
    keys_like = lines if keys_like is None else keys_like
    cost_df = salted_lookup_join(
        charged_lines,
        first_events,
        LINE_KEY,
        "inner",
        keys_like=keys_like,
        tasks=num_partitions,
    )
    if receipts is not None:
        cost_df = allocate_costs(
            charged_lines,
            aggregate_receipts_by_unit(receipts),
            cost_df,
            estimate_num_partitions(lines, receipts),
        )
    return cost_df.withColumns(
        {
            "cost_type_concept_id": lit(concepts.EHR_RECORD),
            "currency_concept_id": lit(concepts.KOREAN_WON),
            "total_cost": col("amount"),
            "revenue_code_source_value": coverage_label,
        }
    )
