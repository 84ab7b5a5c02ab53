"""Typed views of the raw tables. Each retains all rows, and Spark parses only the columns used."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    ltrim,
    posexplode,
    replace,
    trim,
    upper,
    when,
    xxhash64,
)

from chartloom.functions.parsing import (
    as_code,
    as_date,
    as_integer,
    as_timestamp,
    as_number,
    as_text,
    text_or_empty,
)
from chartloom.operators.frames import with_columns_evaluated_once
from chartloom.sources.extract import (
    INPATIENT,
    ITEM_COLUMNS,
    SYMBOL_COLUMNS,
    entry_order_struct,
)

LINE_KEY = ("pt", "svc_date", "src", "serial_no", "order_no")
BILLING_UNIT_KEY = ("pt", "src", "unit_date", "serial_no")
RECEIPT_AMOUNTS = ("payer_charge", "patient_charge", "patient_paid", "nonpay_charge")
LAB_RUN_KEY = ("pt", "reg_date", "lab_id", "lr", "seq")

# Fee and insurance class codes for charge items.
DRUG_FEE_CLASS = 3
MATERIAL_FEE_CLASS = 8
NON_COVERED_CLASS = "01"


def has(*columns: str) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def filter_complete_keys(df: DataFrame, *key_columns: str) -> DataFrame:
    """Keep the typed rows whose ``key_columns`` all parsed to non-null values."""
    return with_columns_evaluated_once(df, *key_columns).filter(has(*key_columns))


def _read(parser: Callable[[str], Column], *columns: str) -> list[Column]:
    return [parser(name).alias(name) for name in columns]


def _serial_no() -> Column:
    """Parse the daily bill number. Always 0 for inpatient stays, which have a single bill."""
    return when(trim("src") == INPATIENT, 0).otherwise(as_integer("serial_no"))


def typed_lines(charge_lines: DataFrame) -> DataFrame:
    """Parse charge lines, retaining each raw row in the ``entry`` struct.

    ``code`` is null when blank. ``route_code`` preserves an empty code as '', because the code
    master classifies in-house items under the empty code.
    """
    return charge_lines.select(
        *_read(as_text, "pt", "item_name", "ins_class", "doctor"),
        *_read(trim, "src"),
        *_read(as_date, "svc_date"),
        *_read(as_integer, "order_no", "fee_class", "days_supply"),
        *_read(as_number, "dose", "freq", "amount"),
        _serial_no().alias("serial_no"),
        as_code("claim_code").alias("code"),
        upper(trim("claim_code")).alias("route_code"),
        trim("ins_class").eqNullSafe(NON_COVERED_CLASS).alias("non_covered"),
        "entered_at",
        entry_order_struct("charge_lines").alias("entry"),
    )


def _date_digits(column: str) -> Column:
    return replace(trim(column), lit("-"), lit(""))


def line_key_hash() -> Column:
    """Hash a raw line's key without parsing it. Equal complete keys produce the same hash."""
    serial_no, order_no = (
        ltrim(trim(c), lit("+-0")) for c in ("serial_no", "order_no")
    )
    bill_no = when(trim("src") != INPATIENT, serial_no)
    return xxhash64(trim("pt"), _date_digits("svc_date"), bill_no, order_no)


def lab_run_key_hash() -> Column:
    """Hash a raw lab run's key without parsing it. See ``line_key_hash``."""
    labels = map(text_or_empty, ("lr", "seq"))
    return xxhash64(trim("pt"), _date_digits("reg_date"), "lab_id", *labels)


def diagnosis_key_hash() -> Column:
    """Hash a raw diagnosis's patient, date and code (ignoring dots). See ``line_key_hash``."""
    code = replace(replace(as_code("dx_code"), lit(".")), lit(" "))
    return xxhash64(trim("pt"), _date_digits("svc_date"), code)


def reject_reason() -> Column:
    """Return the name of a typed line's first null key column, or null if the key is complete."""
    return coalesce(*(when(col(name).isNull(), name) for name in LINE_KEY))


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the raw row and ``reject_reason`` for each typed line with an incomplete key."""
    return lines_df.filter(~has(*LINE_KEY)).select(
        "entry.*", reject_reason().alias("reject_reason")
    )


def parse_encounters(encounters: DataFrame) -> DataFrame:
    """Parse registrations, admissions and stay history. ``visit_date`` is the start date."""
    start_date = as_date("start_date")
    end_date = as_date("end_date")
    return encounters.select(
        *_read(
            as_text, "pt", "visit_kind", "doctor", "admit_route", "discharge_reason"
        ),
        *_read(trim, "src"),
        start_date.alias("visit_date"),
        end_date.alias("end_date"),
        as_timestamp(start_date, "start_hhmm").alias("start_moment"),
        as_timestamp(end_date, "end_hhmm").alias("end_moment"),
        "entered_at",
    )


def parse_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Parse diagnoses, retaining each raw row in the ``entry`` struct."""
    return diagnoses.select(
        *_read(as_text, "pt", "dx_kind", "rule_out"),
        *_read(trim, "src"),
        *_read(as_date, "svc_date"),
        *_read(as_integer, "row_i"),
        as_code("dx_code").alias("code"),
        "entered_at",
        entry_order_struct("diagnoses").alias("entry"),
    )


def parse_receipts(receipts: DataFrame) -> DataFrame:
    return receipts.select(
        *_read(as_text, "pt"),
        *_read(trim, "src"),
        *_read(as_date, "unit_date"),
        _serial_no().alias("serial_no"),
        *RECEIPT_AMOUNTS,
    )


def parse_lab_runs(lab_results: DataFrame, *extra_columns: Column) -> DataFrame:
    """Parse lab device runs, collecting the raw item values into the ``slots`` array."""
    return lab_results.select(
        *_read(as_text, "pt"),
        *_read(as_date, "reg_date"),
        "lab_id",
        *_read(text_or_empty, "lr", "seq"),
        "entered_at",
        array(*ITEM_COLUMNS).alias("slots"),
        *extra_columns,
    )


def explode_lab_values(lab_runs: DataFrame) -> DataFrame:
    """Explode typed runs to one row per non-blank slot: ``item_no``, ``raw_value``, ``value``."""
    return (
        lab_runs.select("*", posexplode("slots").alias("_index", "raw_value"))
        .filter(trim("raw_value") != "")
        .withColumns({"item_no": _item_no(), "value": trim("raw_value")})
        .drop("slots", "_index")
    )


def explode_lab_items(lab_devices: DataFrame) -> DataFrame:
    """Explode devices to one row per named slot, with the raw names and unit symbol."""
    items = posexplode(array(*ITEM_COLUMNS)).alias("_index", "item_name")
    return (
        lab_devices.select(
            "lab_id", "lab_name", array(*SYMBOL_COLUMNS).alias("_symbols"), items
        )
        .filter(trim("item_name") != "")
        .select(
            "lab_id",
            _item_no().alias("item_no"),
            "lab_name",
            "item_name",
            get("_symbols", "_index").alias("symbol"),
        )
    )


def _item_no() -> Column:
    return concat(lit("Item"), (col("_index") + 1).cast("string"))
