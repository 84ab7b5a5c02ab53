"""Streaming monitors that maintain running aggregates to surface data quality issues early."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, sha2, struct, to_json, trunc, when

from chartloom.cdm.measurements import parse_numeric_reading
from chartloom.curation.worklists import filter_unmapped
from chartloom.functions.amounts import null_to_zero, total
from chartloom.mapping.code_maps import CodeMaps
from chartloom.operators.frames import union_all
from chartloom.operators.joins import lookup_join
from chartloom.sources.extract import OUTPATIENT, is_from_sources
from chartloom.sources.records import (
    filter_complete_keys,
    has,
    explode_lab_items,
    explode_lab_values,
    parse_lab_runs,
    typed_lines,
    parse_receipts,
)
from chartloom.sources.warehouse import Transaction
from chartloom.streaming.feed import Feed, MergedTable, DeduplicationStore

# A charge line is late if it is entered more than this many days after its service date.
LATE_AFTER_DAYS = 7


class BillingFeed(Feed):
    """Reconciles outpatient charge lines with receipts, regardless of arrival order or delay.

    Both streams aggregate into the same stored billing unit, which avoids a stream-stream join.
    """

    name = "billing_units"
    inputs = ("charge_lines", "receipts")
    table = MergedTable(
        "live_billing_units",
        ("pt", "unit_date", "serial_no"),
        dict.fromkeys(
            ("line_count", "receipt_count", "line_total", "billed", "paid"), total
        ),
    )

    def prepare(self, charge_lines_df: DataFrame, receipts_df: DataFrame) -> DataFrame:
        key_columns = self.table.key
        line_metrics_df = (
            typed_lines(charge_lines_df.filter(is_from_sources(OUTPATIENT)))
            .withColumnRenamed("svc_date", "unit_date")
            .select(
                *key_columns,
                lit(1).alias("line_count"),
                col("amount").alias("line_total"),
            )
        )
        receipt_metrics_df = parse_receipts(
            receipts_df.filter(is_from_sources(OUTPATIENT))
        ).select(
            *key_columns,
            lit(1).alias("receipt_count"),
            (null_to_zero("payer_charge") + null_to_zero("patient_charge")).alias(
                "billed"
            ),
            (null_to_zero("payer_charge") + null_to_zero("patient_paid")).alias("paid"),
        )
        return filter_complete_keys(
            union_all([line_metrics_df, receipt_metrics_df]), *key_columns
        )

    def absorb(self, batch_df: DataFrame, transaction: Transaction) -> None:
        self.table.merge(self.warehouse, transaction, batch_df)

    def current(self) -> DataFrame:
        status = (
            when(col("receipt_count") == 0, "no_receipt")
            .when(col("line_count") == 0, "no_lines")
            .otherwise("matched")
        )
        return self.table.read(self.warehouse).withColumn("status", status)


class LabValueFeed(Feed):
    """Tracks value counts and ranges per device item and measurement month.

    Devices may resend a run, so runs are deduplicated by a stored hash of the full row.
    """

    name = "lab_values"
    inputs = ("lab_results",)
    seen_runs = DeduplicationStore(
        "live_lab_run_digests", ("digest", "month_start"), "month_start"
    )
    appends_to = (seen_runs.name,)
    table = MergedTable(
        "live_lab_values",
        ("month_start", "lab_id", "item_no"),
        {
            "value_count": F.sum,
            "numeric_count": F.sum,
            "min_value": F.min,
            "max_value": F.max,
        },
        max_parts=1,
    )

    def prepare(self, lab_results_df: DataFrame) -> DataFrame:
        row_json = to_json(
            struct("*"), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
        )
        runs_df = parse_lab_runs(lab_results_df, sha2(row_json, 256).alias("digest"))
        return runs_df.filter(has("reg_date")).select(
            "digest", trunc("reg_date", "month").alias("month_start"), "lab_id", "slots"
        )

    def absorb(self, batch_df: DataFrame, transaction: Transaction) -> None:
        new_runs_df = self.seen_runs.admit(self.warehouse, transaction, batch_df)
        items_df = explode_lab_items(self.masters["lab_devices"])
        numeric_value = parse_numeric_reading("value")
        metrics = {
            "value_count": lit(1),
            "numeric_count": numeric_value.isNotNull().cast("int"),
            "min_value": numeric_value,
            "max_value": numeric_value,
        }
        values_df = lookup_join(
            explode_lab_values(new_runs_df),
            items_df,
            ["lab_id", "item_no"],
            "left_semi",
        )
        self.table.merge(self.warehouse, transaction, values_df.withColumns(metrics))

    def current(self) -> DataFrame:
        return self.table.read(self.warehouse)


class UnmappedCodeFeed(Feed):
    """Counts total and late charge lines per unmapped code and entry week."""

    name = "unmapped_codes"
    inputs = ("charge_lines",)
    table = MergedTable(
        "live_unmapped_codes",
        ("week_start", "code"),
        {
            "line_count": total,
            "late_lines": total,
            "amount_total": total,
            "first_entered_at": F.min,
        },
        max_parts=1,
    )

    def prepare(self, charge_lines_df: DataFrame) -> DataFrame:
        entry_date = col("entered_at").cast("date")
        is_late = datediff(entry_date, "svc_date") > LATE_AFTER_DAYS
        return filter_unmapped(
            typed_lines(charge_lines_df), CodeMaps.of(self.masters)
        ).select(
            trunc(entry_date, "week").alias("week_start"),
            "code",
            lit(1).alias("line_count"),
            is_late.cast("int").alias("late_lines"),
            col("amount").alias("amount_total"),
            col("entered_at").alias("first_entered_at"),
        )

    def absorb(self, batch_df: DataFrame, transaction: Transaction) -> None:
        self.table.merge(self.warehouse, transaction, batch_df)

    def current(self) -> DataFrame:
        return self.table.read(self.warehouse)
