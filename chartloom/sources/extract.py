"""Read the twelve raw tables of the hospital extract with explicit schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from functools import cache, reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, trim

from chartloom.runtime.steps import run_for_each

# Values of the src column, which identifies a row's source table in the hospital system.
OUTPATIENT = "OP"
INPATIENT = "IP"
STAY_HISTORY = "HISTORY"
CARE_SETTINGS = (OUTPATIENT, INPATIENT)

LAB_SLOTS = range(1, 41)
ITEM_COLUMNS = [f"item{slot}" for slot in LAB_SLOTS]
SYMBOL_COLUMNS = [f"symbol{slot}" for slot in LAB_SLOTS]

_TABLE_COLUMNS = {
    "patients": "pt sex birth doctor entered_at",
    "encounters": """pt src start_date start_hhmm visit_kind doctor end_date end_hhmm admit_route
        discharge_reason entered_at""",
    "diagnoses": "pt src svc_date dx_code dx_name dx_kind rule_out row_i doctor entered_at",
    "charge_lines": """pt src svc_date serial_no order_no claim_code item_name fee_class ins_class
        days_supply dose freq amount doctor entered_at""",
    "receipts": """pt src unit_date serial_no payer_charge patient_charge patient_paid
        nonpay_charge entered_at""",
    "lab_results": f"pt reg_date lab_id lr seq {' '.join(ITEM_COLUMNS)} entered_at",
    "clinical_notes": "pt src svc_date body entered_at",
    "reference_files": "file_name line_no line_text",
    "staff_accounts": "user_id user_name dept birth modified_at",
    "code_master": """claim_code ins_class rev_class fee_class apply_date name_local name_en spec
        maker ingredient""",
    "lab_devices": f"lab_id lab_name {' '.join(ITEM_COLUMNS + SYMBOL_COLUMNS)}",
    "code_maps": """map_name source_domain local_code local_name target_concept target_domain
        valid_start valid_end invalid_reason seq source_concept lab_name item_name left_concept
        right_concept""",
}
# Columns not listed here are strings.
_TYPE_OVERRIDES = {
    "entered_at": "timestamp_ntz",
    "modified_at": "timestamp_ntz",
    "lab_id": "bigint",
    "line_no": "bigint",
    "payer_charge": "bigint",
    "patient_charge": "bigint",
    "patient_paid": "bigint",
    "nonpay_charge": "bigint",
}
COLUMN_TYPES = {
    table: {name: _TYPE_OVERRIDES.get(name, "string") for name in names.split()}
    for table, names in _TABLE_COLUMNS.items()
}
SCHEMAS = {
    table: ", ".join(f"{name} {data_type}" for name, data_type in types.items())
    for table, types in COLUMN_TYPES.items()
}


def is_from_sources(*sources: str) -> Column:
    """Return a predicate matching rows whose trimmed ``src`` is one of ``sources``."""
    src = col("src")
    # The substring filter can be pushed down to skip Parquet row groups; the trimmed one cannot.
    return reduce(or_, map(src.contains, sources)) & trim(src).isin(*sources)


def filter_known_sources(table: str, df: DataFrame) -> DataFrame:
    """Drop rows whose ``src`` is not a known source for ``table``."""
    if "src" not in COLUMN_TYPES[table]:
        return df
    history_sources = (STAY_HISTORY,) if table == "encounters" else ()
    return df.filter(is_from_sources(*CARE_SETTINGS, *history_sources))


def entry_order_struct(table: str) -> Column:
    """Return a raw row as a struct that sorts by ``entered_at``, then by the remaining columns.

    Its minimum is the earliest entered row and its maximum the latest. Both support map-side
    aggregation and are deterministic regardless of input order.
    """
    return struct(
        "entered_at", *(name for name in COLUMN_TYPES[table] if name != "entered_at")
    )


class MissingInputError(LookupError):
    """Raised when required input is missing. ``names`` lists tables, ``table.column`` or files."""

    def __init__(self, names: Iterable[str]):
        self.names = sorted(set(names))
        super().__init__(f"The input lacks {', '.join(self.names)}")


class Extract:
    """Access to the raw tables by name, as in ``extract["patients"]``.

    A missing table or column raises ``MissingInputError``. An all-null column counts as present.
    """

    def __init__(self, spark: SparkSession, read_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._read = read_table
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> Extract:
        """Create an extract backed by the files or folders at ``<folder>/<table>.parquet``."""

        @cache
        def read_table(table: str) -> DataFrame:
            path = f"{folder}/{table}.parquet"
            try:
                require_columns(table, spark.read.parquet(path).columns)
            except AnalysisException as error:
                raise MissingInputError([table]) from error
            return spark.read.schema(SCHEMAS[table]).parquet(path)

        return cls(spark, read_table)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            df = self._read(table)
            require_columns(table, df.columns)
            self._tables[table] = filter_known_sources(table, df)
        return self._tables[table]

    def lacking(self, tables: Iterable[str]) -> list[str]:
        """Return the missing tables and columns among ``tables``, without reading any rows."""

        def find_missing_inputs(table: str) -> list[str]:
            try:
                self[table]
            except MissingInputError as error:
                return error.names
            return []

        return [
            name
            for names in run_for_each(self.spark, tables, find_missing_inputs).values()
            for name in names
        ]

    def entered_before(self, cutoff: date) -> Extract:
        """Return an extract of rows entered before ``cutoff``, with full reference tables."""
        return self._entered(col("entered_at") < _start_of_day(cutoff))

    def entered_since(self, cutoff: date) -> Extract:
        """Return an extract of rows entered on or after ``cutoff``, with full reference tables."""
        return self._entered(col("entered_at") >= _start_of_day(cutoff))

    def _entered(self, condition: Column) -> Extract:
        def read_table(table: str) -> DataFrame:
            df = self._read(table)
            return df.filter(condition) if "entered_at" in COLUMN_TYPES[table] else df

        return Extract(self.spark, read_table)


def require_columns(table: str, actual_columns: Iterable[str]) -> None:
    if missing := set(COLUMN_TYPES[table]) - {name.lower() for name in actual_columns}:
        raise MissingInputError(f"{table}.{name}" for name in missing)


def _start_of_day(day: date) -> Column:
    return lit(day.isoformat()).cast("timestamp_ntz")
