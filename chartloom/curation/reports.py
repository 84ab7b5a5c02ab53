"""Definitions and export of the TSV reports used by curators."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from chartloom.curation import masters, worklists
from chartloom.operators.numbering import add_sequential_ids
from chartloom.runtime.scratch import temporary_tables
from chartloom.runtime.steps import run_for_each
from chartloom.sources.extract import Extract
from chartloom.sources.formats import TSV
from chartloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Report:
    """A report definition.

    If ``most`` is set, rows are ranked by that column in descending order, with the SQL
    expressions in ``then`` as tiebreakers.
    """

    rows: Callable[[Extract], DataFrame]
    most: str | None = None
    then: tuple[str, ...] = ("code",)

    def build(self, extract: Extract) -> DataFrame:
        df = self.rows(extract)
        if self.most is None:
            return df
        order_by = [desc(self.most), *map(expr, self.then)]
        return add_sequential_ids(df, order_by, "list_rank").orderBy("list_rank")


REPORTS = {
    "unmapped_conditions": Report(worklists.conditions_to_map, "use_count"),
    "unmapped_drugs": Report(worklists.drugs_to_map, "amount_total"),
    "unmapped_devices": Report(worklists.devices_to_map, "amount_total"),
    "unmapped_procedures": Report(worklists.procedures_to_map, "amount_total"),
    # Sort item_no by length first so that Item2 comes before Item10.
    "unmapped_lab_items": Report(
        worklists.lab_items_to_map,
        "use_count",
        ("lab_id", "length(item_no)", "item_no"),
    ),
    "uncoded_lines": Report(
        worklists.lines_without_code, "amount_total", ("item_name", "src", "ins_class")
    ),
    "latest_drug_master": Report(masters.current_drugs),
    "lab_item_master": Report(masters.device_items),
    "diagnosis_master": Report(masters.diagnosis_codes),
}


def export_reports(
    extract: Extract, warehouse: Warehouse, names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Overwrite the named reports (all by default) and return them as read back from their files.

    A large report spans multiple files, each with a header; file name order matches rank order.
    """
    names = list(REPORTS if names is None else names)
    if unknown := sorted(set(names) - set(REPORTS)):
        raise ValueError(f"Unknown reports {unknown}; choose from {list(REPORTS)}")
    with temporary_tables(extract.spark):
        return run_for_each(
            extract.spark,
            names,
            lambda name: warehouse.replace(name, REPORTS[name].build(extract), TSV),
        )
