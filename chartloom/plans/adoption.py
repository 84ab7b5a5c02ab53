"""Import the id maps of a legacy system so that the ids it assigned remain valid.

Everything else in a warehouse can be rebuilt from the extract, but external studies and exports
reference these ids. A wrong entry would assign one patient's records to another, so the import is
atomic and only succeeds if keys and ids remain one-to-one across incoming and stored entries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json, when, xxhash64

from chartloom.cdm.ids import ID_MAPS
from chartloom.functions.parsing import as_date, as_integer, as_text, text_or_empty
from chartloom.operators.frames import union_all
from chartloom.operators.id_map import IdMap
from chartloom.operators.repeats import split_by_repeats
from chartloom.runtime.filesystem import SharedPath
from chartloom.runtime.scratch import materialize
from chartloom.runtime.steps import run_for_each
from chartloom.sources.extract import MissingInputError
from chartloom.sources.formats import PARQUET, FileFormat
from chartloom.sources.warehouse import Warehouse

_as_id = partial(as_integer, width="bigint")
# Parse key columns the same way loads do, so that padded keys still match their records.
_COLUMN_PARSERS = {
    **dict.fromkeys(("pt", "user_id", "src"), as_text),
    **dict.fromkeys(("visit_date", "svc_date", "event_date"), as_date),
    **dict.fromkeys(("serial_no", "order_no", "map_index"), as_integer),
    **dict.fromkeys(("item_no", "lr", "seq"), text_or_empty),
    "lab_id": _as_id,
}
# Tests sourced from charge lines have no lab device.
_NULLABLE_COLUMNS = {"lab_id"}


class IdMapValidationError(ValueError):
    """Raised when incoming id maps fail validation. No entries are stored.

    ``faults`` has one row per error, with the ``id_map``, the ``entry`` as JSON, and a ``fault``:

    - ``unreadable``: a value is missing or malformed, or the id is below 1; ``count`` is the
      number of affected rows;
    - ``key_with_several_ids`` or ``id_with_several_keys``: ``count`` is the number of conflicting
      ids or keys.
    """

    def __init__(self, faults: DataFrame):
        self.faults = faults
        super().__init__("The id maps have unreadable or conflicting entries")


def read_id_maps(
    spark: SparkSession,
    folder: str,
    file_format: FileFormat = PARQUET,
    renamed: Mapping[str, str] | None = None,
) -> dict[IdMap, DataFrame]:
    """Read the files or subfolders named after an id map, such as ``person_id_map.csv``.

    ``renamed`` maps source column names to the expected names. Text files must have a header and
    one entry per line, so that large files can be split across tasks.

    Raises:
        MissingInputError: If the folder contains no id maps.
    """
    # Leave lineSep unset so that carriage return line endings are also accepted.
    options = {
        key: value for key, value in file_format.options.items() if key != "lineSep"
    }
    options |= {
        "format": file_format.source,
        "mode": "FAILFAST",
        "enforceSchema": "false",
    }
    names = SharedPath(spark, folder).children()
    incoming_maps = {}
    for id_map in ID_MAPS:
        if paths := [
            f"{folder}/{name}" for name in names if name.split(".")[0] == id_map.name
        ]:
            incoming_maps[id_map] = spark.read.load(
                paths, **options
            ).withColumnsRenamed(renamed or {})
    if not incoming_maps:
        raise MissingInputError(id_map.name for id_map in ID_MAPS)
    return incoming_maps


def import_id_maps(
    warehouse: Warehouse, incoming_maps: Mapping[IdMap, DataFrame]
) -> dict[str, int]:
    """Store new entries from ``incoming_maps`` and return the number added to each map.

    Values may be typed or strings. Extra columns are ignored and entries are deduplicated, so the
    import is idempotent. A map may use an older key with fewer columns, and ids may have gaps.
    Later loads assign ids to new keys starting after the maximum id.

    Raises:
        MissingInputError: If a map is missing a required column.
        IdMapValidationError: If any entry is invalid or conflicts with an incoming or stored entry.
    """
    spark = warehouse.spark
    by_name = {id_map.name: id_map for id_map in incoming_maps}
    normalized = {
        id_map.name: _normalize_entries(id_map, df)
        for id_map, df in incoming_maps.items()
    }
    with warehouse.all_or_nothing(unless_changed=by_name) as txn:
        merged = run_for_each(
            spark,
            by_name,
            lambda name: _merge_with_stored(txn, by_name[name], normalized[name]),
        )
        errors = run_for_each(
            spark,
            by_name,
            lambda name: _find_validation_errors(by_name[name], merged[name]),
        )
        if error_dfs := [df for df in errors.values() if not df.isEmpty()]:
            raise IdMapValidationError(union_all(error_dfs))
        new_entries = {
            name: df.filter(~col("is_stored")) for name, df in merged.items()
        }
        return run_for_each(
            spark, by_name, lambda name: by_name[name].add(txn, new_entries[name])
        )


def _normalize_entries(id_map: IdMap, incoming_df: DataFrame) -> DataFrame:
    """Select the key and id as strings, using defaults for columns that older schemas lack."""
    present = {name.lower() for name in incoming_df.columns}
    required = (*id_map.key, id_map.id_column)
    defaults = {name: lit(value) for name, value in id_map.added_later.items()}
    if missing := set(required) - present - defaults.keys():
        raise MissingInputError(f"{id_map.name}.{name}" for name in missing)
    values = (col(name) if name in present else defaults[name] for name in required)
    return incoming_df.select(*(value.cast("string") for value in values)).toDF(
        *required
    )


def _merge_with_stored(
    warehouse: Warehouse, id_map: IdMap, normalized_df: DataFrame
) -> DataFrame:
    """Union and deduplicate incoming and stored entries.

    For invalid entries, the ``unreadable`` column holds the raw values as JSON.
    """
    parsed = {name: _COLUMN_PARSERS[name](name) for name in id_map.key}
    parsed[id_map.id_column] = _as_id(id_map.id_column)

    def is_valid_value(name: str) -> Column:
        return parsed[name].isNotNull() | (
            as_text(name).isNull() & lit(name in _NULLABLE_COLUMNS)
        )

    is_valid_entry = reduce(
        and_, map(is_valid_value, parsed), parsed[id_map.id_column] > 0
    )
    dfs = [
        normalized_df.select(
            *(value.alias(name) for name, value in parsed.items()),
            when(~is_valid_entry, to_json(struct(*parsed))).alias("unreadable"),
            lit(False).alias("is_stored"),
        )
    ]
    id_map.upgrade(warehouse)
    if (stored_df := warehouse.find(id_map.name)) is not None:
        dfs.append(stored_df.withColumn("is_stored", lit(True)))
    return materialize(
        union_all(dfs)
        .groupBy(*parsed, "unreadable")
        .agg(F.max("is_stored").alias("is_stored"), count("*").alias("count"))
    )


def _find_validation_errors(id_map: IdMap, merged_df: DataFrame) -> DataFrame:
    """Report invalid entries and violations of the one-to-one mapping between keys and ids.

    Conflicts are counted rather than collected, so a key with many ids costs no more than others.
    """
    valid_df = merged_df.filter(col("unreadable").isNull())
    # Keys have up to ten columns, so only shuffle the full key for rows with a duplicate hash.
    _, duplicate_hash_df = split_by_repeats(valid_df, xxhash64(*id_map.key))

    def format_errors(error_type: str, df: DataFrame, entry: Column) -> DataFrame:
        columns = (lit(id_map.name), lit(error_type), entry, "count")
        return df.select(*columns).toDF("id_map", "fault", "entry", "count")

    def find_duplicates(
        error_type: str, df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        duplicates_df = df.groupBy(*columns).count().filter(col("count") > 1)
        return format_errors(error_type, duplicates_df, to_json(struct(*columns)))

    return materialize(
        format_errors(
            "unreadable", merged_df.dropna(subset="unreadable"), col("unreadable")
        )
        .union(find_duplicates("key_with_several_ids", duplicate_hash_df, id_map.key))
        .union(find_duplicates("id_with_several_keys", valid_df, [id_map.id_column]))
    )
