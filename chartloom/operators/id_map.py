"""Persistent mappings from source keys to dense, stable surrogate IDs.

A map is as large as the table it provides IDs for, so it is stored bucketed. Later loads look up
existing IDs and detect new keys with one left join that reads the map once without shuffling it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct

from chartloom.operators.hot_keys import estimate_size_bytes
from chartloom.operators.joins import join_null_safe
from chartloom.operators.numbering import add_sequential_ids
from chartloom.runtime.scratch import materialize, temporary_tables
from chartloom.runtime.session import get_shuffle_partitions
from chartloom.sources.buckets import BucketedParquet
from chartloom.sources.formats import PARQUET
from chartloom.sources.warehouse import Warehouse

# Target bucket size. The bucket count is capped at the number of tasks or shuffle partitions.
BYTES_PER_BUCKET = 1 << 20
# Rewrite a map when it needs MAX_GROWTH times as many buckets or appends reach MAX_FOLDERS folders.
MAX_GROWTH = 4
MAX_FOLDERS = 64


@dataclass(frozen=True)
class IdMap:
    """An append-only table mapping source keys to surrogate IDs.

    New keys get sequential IDs after the maximum stored ID, sorted by the ``key`` columns in the
    order given. ``added_later`` provides default values for key columns that are missing from
    maps with an older schema.
    """

    name: str
    id_column: str
    key: tuple[str, ...]
    added_later: Mapping[str, int | str] = field(default_factory=dict, compare=False)

    def assign(
        self,
        warehouse: Warehouse,
        rows: DataFrame,
        tasks: int | None = None,
        buckets_on_demand: bool = False,
    ) -> DataFrame:
        """Store IDs for new keys and return ``rows``, which must be unique by key, with their IDs.

        IDs are added directly to new rows, avoiding a join back to the map. ``tasks`` is the number
        of partitions needed to hold ``rows``; it caps the sort partition and bucket counts.

        With ``buckets_on_demand``, a large new map is stored in key order, which avoids a shuffle
        and uses much less space. It is bucketed by the first call that needs to join it.
        """
        self.upgrade(warehouse)
        layout = self._bucketed_for(warehouse, rows, tasks)
        # Concurrent writers starting from the same ID would assign duplicates, so the later fails.
        with warehouse.transaction(unless_changed=[self.name]) as txn:
            existing_rows, max_id = None, 0
            if warehouse.folders(self.name):
                max_id = int(warehouse.labels()[self._highest_label])
                joined = self._joined(warehouse, rows, "left")
                existing_rows = joined.dropna(subset=self.id_column)
                rows = joined.filter(isnull(self.id_column)).drop(self.id_column)
            elif buckets_on_demand and layout.buckets > 1:
                layout = PARQUET
            new_rows = add_sequential_ids(
                rows, self.key, self.id_column, after=max_id, tasks=tasks
            )
            if (num_added := new_rows.count()) or existing_rows is None:
                txn.append(
                    self.name, new_rows.select(*self.key, self.id_column), layout
                )
                txn.label(self._highest_label, str(max_id + num_added))
        return (
            new_rows if existing_rows is None else existing_rows.unionByName(new_rows)
        )

    def extend(self, warehouse: Warehouse, keys: DataFrame) -> DataFrame:
        """Store IDs for any new ``keys``, which must be distinct, and return the full map."""
        with temporary_tables(warehouse.spark):
            self.assign(warehouse, keys.select(*self.key))
        return warehouse.read(self.name)

    def add(self, warehouse: Warehouse, entries: DataFrame) -> int:
        """Append entries with preassigned IDs and return their count. Keys and IDs must be new."""
        num_added, max_id = entries.agg(count("*"), F.max(self.id_column)).first()
        if num_added:
            layout = self._bucketed_for(warehouse, entries)
            with warehouse.transaction(unless_changed=[self.name]) as txn:
                if warehouse.folders(self.name):
                    max_id = max(max_id, int(warehouse.labels()[self._highest_label]))
                txn.append(self.name, entries.select(*self.key, self.id_column), layout)
                txn.label(self._highest_label, str(max_id))
        return num_added

    def recall(self, warehouse: Warehouse, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose keys are in the map, with their IDs. The map is not changed."""
        if warehouse.buckets(self.name):
            return self._joined(warehouse, rows, "inner")
        # Sorted keys compress so well that Spark might otherwise try to broadcast a large map.
        return join_null_safe(
            rows, warehouse.read(self.name).hint("merge"), self.key, "inner"
        )

    def stand_in(self, rows: DataFrame) -> DataFrame:
        """Use the source key as a placeholder ID, for steps that only need to distinguish rows."""
        key = col(self.key[0]) if len(self.key) == 1 else struct(*self.key)
        return rows.withColumn(self.id_column, key)

    def upgrade(self, warehouse: Warehouse) -> None:
        """Migrate a stored map by backfilling missing key columns. Existing IDs are preserved."""
        if not warehouse.folders(self.name):
            return
        if not (
            missing_columns := set(self.key) - set(warehouse.schema(self.name).names)
        ):
            return
        if missing_defaults := missing_columns - set(self.added_later):
            raise ValueError(
                f"{self.name} lacks key columns with no default: {sorted(missing_defaults)}"
            )
        defaults = {name: lit(self.added_later[name]) for name in missing_columns}
        with warehouse.transaction(unless_changed=[self.name]) as txn:
            backfilled = warehouse.read(self.name).withColumns(defaults)
            upgraded = txn.replace(
                self.name, backfilled.select(*self.key, self.id_column)
            )
            self.require_unique(upgraded)

    def require_unique(self, entries: DataFrame) -> None:
        """Raise ValueError if ``entries`` contains duplicate keys or IDs."""
        for columns in (self.key, (self.id_column,)):
            if not entries.groupBy(*columns).count().filter(col("count") > 1).isEmpty():
                raise ValueError(
                    f"{self.name} repeats values of ({', '.join(columns)})"
                )

    @property
    def _highest_label(self) -> str:
        """The label under which every bucketed write records the maximum ID, to avoid a scan."""
        return f"highest id of {self.name}"

    def _joined(self, warehouse: Warehouse, rows: DataFrame, how: str) -> DataFrame:
        layout = BucketedParquet(key=self.key, buckets=warehouse.buckets(self.name))
        folders = warehouse.folders(self.name)
        schema = warehouse.schema(self.name)
        with layout.joined(rows, folders, schema, how) as joined:
            return materialize(joined)

    def _bucketed_for(
        self, warehouse: Warehouse, rows: DataFrame, tasks: int | None = None
    ) -> BucketedParquet:
        """Return the layout, rewriting the map first if it has too few buckets or too many folders."""
        stored_map = warehouse.find(self.name)
        num_buckets = warehouse.buckets(self.name)
        size_bytes = max(
            estimate_size_bytes(df) for df in (rows, stored_map) if df is not None
        )
        target_buckets = min(
            size_bytes // BYTES_PER_BUCKET + 1,
            tasks or get_shuffle_partitions(warehouse.spark),
        )
        if (
            target_buckets < num_buckets * MAX_GROWTH
            and len(warehouse.folders(self.name)) < MAX_FOLDERS
        ):
            return BucketedParquet(key=self.key, buckets=num_buckets)
        layout = BucketedParquet(key=self.key, buckets=max(target_buckets, num_buckets))
        if stored_map is not None:
            with warehouse.transaction(unless_changed=[self.name]) as txn:
                max_id = warehouse.highest(self.name, self.id_column)
                txn.replace(self.name, warehouse.read(self.name), layout)
                txn.label(self._highest_label, str(max_id))
        return layout
