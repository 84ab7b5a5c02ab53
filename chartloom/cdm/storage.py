"""Idempotent strategies for writing CDM tables to the warehouse."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2

from chartloom.cdm.conditions import CONDITION_KEY, CONDITION_ORDER
from chartloom.cdm.cost import COST_ORDER
from chartloom.cdm.notes import NOTE_ORDER
from chartloom.cdm.periods import PERIOD_ORDER
from chartloom.functions.amounts import null_to_zero
from chartloom.model.layout import TableSchema
from chartloom.model.tables import CDM_TABLES, CONDITION_OCCURRENCE, MEASUREMENT, NOTE
from chartloom.operators.frames import repeat_rows
from chartloom.operators.id_sets import filter_new_ids
from chartloom.operators.joins import filter_new_keys
from chartloom.operators.numbering import add_sequential_ids
from chartloom.runtime.scratch import materialize
from chartloom.sources.warehouse import Warehouse

# The condition table truncates codes to 50 characters, so the full codes of the stored
# conditions are kept in a separate key table.
CONDITION_KEYS = "condition_occurrence_keys"
# In-place measurements have no id map, so this table tracks the stored row count for each key.
MEASUREMENT_KEYS = "measurement_keys"
_KEY_TABLES = {
    CONDITION_OCCURRENCE.name: CONDITION_KEYS,
    MEASUREMENT.name: MEASUREMENT_KEYS,
}

# The two rule sets for loading a table. They use different row keys and assign ids differently.
STANDARD_RULES = "standard"
IN_PLACE_RULES = "in-place"

AppendFn = Callable[[Warehouse, TableSchema, DataFrame], None]


def validate_load_rules(
    warehouse: Warehouse, tables: Iterable[str], rules: str
) -> None:
    """Raise if any of ``tables`` contains rows loaded under a different rule set."""
    labels = warehouse.labels()
    if conflicts := [
        t for t in tables if labels.get(t, rules) != rules and warehouse.folders(t)
    ]:
        raise ValueError(
            f"Only a full reload can put {', '.join(conflicts)} under the {rules} rules"
        )


@contextmanager
def writing(
    warehouse: Warehouse, tables: Collection[str], rules: str, anew: bool = False
) -> Iterator[Warehouse]:
    """Yield a warehouse for writing ``tables`` under the given load ``rules``.

    With ``anew``, the tables start empty. Readers see any existing rows until the block succeeds,
    when all new tables are published atomically. Otherwise each write is visible once it commits.
    """
    with replacing(warehouse, tables if anew else ()) as target:
        validate_load_rules(target, tables, rules)
        with target.transaction() as txn:
            for name in tables:
                txn.label(name, rules)
                if not target.folders(name):
                    txn.empty(name, CDM_TABLES[name].schema)
        yield target


@contextmanager
def replacing(warehouse: Warehouse, names: Collection[str]) -> Iterator[Warehouse]:
    """Yield a warehouse with the named tables truncated. Existing rows are kept on failure."""
    names = [*names, *(_KEY_TABLES[name] for name in names if name in _KEY_TABLES)]
    if not any(map(warehouse.folders, names)):
        yield warehouse
        return
    with warehouse.all_or_nothing(unless_changed=names) as view:
        with view.transaction() as txn:
            for name in names:
                txn.empty(name)
        yield view


def append_above_high_water(
    warehouse: Warehouse, layout: TableSchema, rows: DataFrame
) -> None:
    """Append rows with an id above the table's high-water mark, without joining to the table."""
    high_water_mark = warehouse.highest(layout.name, layout.id_column)
    warehouse.append(
        layout.name,
        layout.conform(rows.filter(col(layout.id_column) > high_water_mark)),
    )


def append_missing_ids(
    warehouse: Warehouse, layout: TableSchema, rows: DataFrame
) -> None:
    """Append rows whose id is not yet in the table.

    This requires a join, but also backfills rows that were assigned an id long before they could
    be built, such as an event whose patient master record arrived late.
    """
    if (stored := warehouse.find(layout.name)) is not None:
        rows = filter_new_ids(rows, stored, layout.id_column)
    high_water_mark = warehouse.highest(layout.name, layout.id_column)
    with warehouse.transaction() as txn:
        appended = txn.append(layout.name, layout.conform(rows))
        if (
            high_water_mark
            and not appended.filter(col(layout.id_column) < high_water_mark).isEmpty()
        ):
            txn.label(_gap_fill_label(layout.name), uuid.uuid4().hex)


def get_load_marker(warehouse: Warehouse, table: str) -> str:
    """Return a marker that is stable while the table only gains rows above its high-water mark.

    It identifies the first write of the table's current contents, which changes on any reload or
    other overwrite, and the latest write that backfilled gaps in its ids.
    """
    first_write = [folder.rpartition("/")[2] for folder in warehouse.folders(table)[:1]]
    return " ".join(
        [*first_write, warehouse.labels().get(_gap_fill_label(table), "appended")]
    )


def _gap_fill_label(table: str) -> str:
    return f"gaps filled in {table}"


def _assign_next_ids(
    warehouse: Warehouse,
    layout: TableSchema,
    rows: DataFrame,
    order_by: Sequence[str],
    then_by: str | None = None,
) -> DataFrame:
    max_id = warehouse.highest(layout.name, layout.id_column)
    return add_sequential_ids(
        _select_required_columns(rows, layout, order_by),
        order_by,
        layout.id_column,
        max_id,
        then_by,
    )


def _select_required_columns(
    rows: DataFrame, layout: TableSchema, order_by: Sequence[str]
) -> DataFrame:
    required_columns = {*layout.columns, *order_by}
    return rows.select(*(name for name in rows.columns if name in required_columns))


def append_unmatched(
    warehouse: Warehouse,
    layout: TableSchema,
    rows: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
) -> None:
    """Append rows with no stored match on ``key_columns``, assigning ids after the current maximum."""
    new_rows = filter_new_keys(rows, warehouse.find(layout.name), key_columns)
    warehouse.append(
        layout.name,
        layout.conform(_assign_next_ids(warehouse, layout, new_rows, order_by)),
    )


def get_new_notes(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Return the notes with no stored match on person, date and text, with ids assigned.

    Texts are compared by digest to avoid shuffling the full stored text.
    """
    if (stored := warehouse.find(NOTE.name)) is not None:
        rows, stored = (
            df.withColumn("digest", sha2("note_text", 256)) for df in (rows, stored)
        )
        rows = filter_new_keys(rows, stored, ["digest", "person_id", "note_date"])
    return NOTE.conform(
        _assign_next_ids(warehouse, NOTE, rows, NOTE_ORDER, then_by="note_text")
    )


def append_conditions(
    warehouse: Warehouse, rows: DataFrame, key_columns: Sequence[str] = CONDITION_KEY
) -> DataFrame:
    """Append conditions with no stored match on ``key_columns``; return them with id and code."""
    new_rows = filter_new_keys(rows, warehouse.find(CONDITION_KEYS), key_columns)
    rows_with_ids = _assign_next_ids(
        warehouse, CONDITION_OCCURRENCE, new_rows, CONDITION_ORDER
    )
    with warehouse.transaction() as txn:
        txn.append(
            CONDITION_OCCURRENCE.name, CONDITION_OCCURRENCE.conform(rows_with_ids)
        )
        txn.append(CONDITION_KEYS, rows_with_ids.select(*CONDITION_ORDER))
    return rows_with_ids


def append_measurements(warehouse: Warehouse, rows: DataFrame) -> None:
    """Append measurements until the stored count of each ``identity`` reaches its count in ``rows``."""
    stored_keys = warehouse.find(MEASUREMENT_KEYS)
    if stored_keys is None and warehouse.folders(MEASUREMENT.name):
        raise ValueError(
            f"Without {MEASUREMENT_KEYS}, the measurements need a full reload"
        )
    order_by = ("person_id", "measurement_date", "identity")
    missing = _select_required_columns(rows, MEASUREMENT, order_by)
    missing = missing.groupBy(*missing.columns).count()
    if stored_keys is not None:
        stored_counts = stored_keys.groupBy("identity").agg(
            F.sum("count").alias("stored")
        )
        # Both sides are pre-aggregated, so the join has no skew and may reuse the counts' shuffle.
        missing = missing.join(stored_counts, "identity", "left")
        missing = missing.withColumn("count", col("count") - null_to_zero("stored"))
    missing = materialize(missing.filter(col("count") > 0))
    rows_with_ids = _assign_next_ids(
        warehouse, MEASUREMENT, repeat_rows(missing, "count"), order_by
    )
    with warehouse.transaction() as txn:
        txn.append(MEASUREMENT.name, MEASUREMENT.conform(rows_with_ids))
        txn.append(MEASUREMENT_KEYS, missing.select("identity", "count"))


def overwrite_table(
    warehouse: Warehouse, layout: TableSchema, rows: DataFrame, order_by: Sequence[str]
) -> None:
    """Overwrite the table with ``rows``, assigning sequential ids starting at 1."""
    rows_with_ids = add_sequential_ids(
        _select_required_columns(rows, layout, order_by), order_by, layout.id_column
    )
    warehouse.replace(layout.name, layout.conform(rows_with_ids))


def write_table(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    append_fn: AppendFn = append_above_high_water,
) -> None:
    """Update a stored table from its complete set of built ``rows``.

    Observation periods and costs are overwritten, because a late-arriving record can extend a
    period or change the allocation of a whole bill. All other tables are append-only, and those
    with an id map are written by ``append_fn``.
    """
    layout = CDM_TABLES[table]
    match table:
        case "observation_period":
            overwrite_table(warehouse, layout, rows, PERIOD_ORDER)
        case "cost":
            overwrite_table(warehouse, layout, rows, COST_ORDER)
        case "condition_occurrence":
            append_conditions(warehouse, rows)
        case "note":
            warehouse.append(table, get_new_notes(warehouse, rows))
        case _:
            append_fn(warehouse, layout, rows)
