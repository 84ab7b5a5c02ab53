"""Transactional, file-based storage for job output tables.

Every write goes to a new subfolder, ``<root>/<table>/<time>-<suffix>``, and becomes visible once
a JSON manifest in ``<root>/_commits`` references it. As a result, readers never see partial writes,
multiple tables can be updated atomically, and a job can overwrite a table it is reading. This
module never deletes data; ``superseded`` lists the folders that a retention job can remove.

Only one process may write to a warehouse at a time. Its threads can share one instance.
"""

from __future__ import annotations

import copy
import json
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from chartloom.operators.frames import create_empty_df
from chartloom.runtime.filesystem import SharedPath
from chartloom.runtime.scratch import new_scratch_folder
from chartloom.runtime.steps import raise_if_cancelled
from chartloom.sources.formats import FORMATS, PARQUET, FileFormat

_PARTITION_COLUMN = "part"


class Warehouse:
    """Tables stored under ``root``, which defaults to a new folder in shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_folder(spark, "warehouse")).rstrip("/")
        self._lock = threading.RLock()
        commit_files = SharedPath(spark, f"{self.root}/_commits").children()
        versions = [
            int(name.removesuffix(".json"))
            for name in commit_files
            if name.endswith(".json")
        ]
        self._next_version = max(versions, default=1)
        self._listing: dict = {"tables": {}, "batches": {}}
        self._held_back: Transaction | None = None

    def tables(self) -> list[str]:
        return sorted(self._current()["tables"])

    def folders(self, name: str) -> list[str]:
        """Return the table's current data folders, for use by tools outside Spark."""
        metadata = self._current()["tables"].get(name, {})
        return [f"{self.root}/{folder}" for folder in metadata.get("folders", ())]

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entry_of(name)["schema"])

    def buckets(self, name: str) -> int:
        """Return the number of buckets per data folder, or 0 if the table has none."""
        return self._entry_of(name).get("buckets", 0) if self.folders(name) else 0

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or selected ``partitions``, unaffected by later commits."""
        metadata = self._entry_of(name)
        schema = StructType.fromJson(metadata["schema"])
        selected_folders = (
            f
            for f in metadata["folders"]
            if partitions is None or _get_partition_value(f) in (None, *partitions)
        )
        if not (paths := [f"{self.root}/{folder}" for folder in selected_folders]):
            return create_empty_df(self.spark, schema)
        return FORMATS[metadata["format"]].read(self.spark, paths, schema)

    def find(
        self, name: str, partitions: Collection[str] | None = None
    ) -> DataFrame | None:
        """Like ``read``, but return None if the table is missing or has no data folders."""
        return self.read(name, partitions) if self.folders(name) else None

    def highest(self, name: str, id_column: str) -> int:
        """Return the table's high-water mark: its maximum ID, or 0 if it has no rows."""
        df = self.find(name)
        return 0 if df is None else df.agg(F.max(id_column)).first()[0] or 0

    def last_batch(self, stream: str) -> int:
        """Return the stream's last committed batch ID, or -1 if there is none."""
        return self._current()["batches"].get(stream, -1)

    def labels(self) -> dict[str, str]:
        """Return the labels set by writers, keyed by table name."""
        return self._current().get("labels", {})

    def superseded(self) -> list[str]:
        """List folders orphaned by overwrites or failed writes. Call only when no job is writing."""
        active_paths = {
            folder for name in self.tables() for folder in self.folders(name)
        }
        parent_paths = {folder.rpartition("/")[0] for folder in active_paths}
        parent_paths |= {f"{self.root}/{name}" for name in self.tables()}
        child_paths = {
            f"{parent}/{name}"
            for parent in parent_paths
            for name in SharedPath(self.spark, parent).children()
        }
        return sorted(
            path
            for path in child_paths - active_paths - parent_paths
            if not path.endswith("/_SUCCESS")
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        with self.transaction() as txn:
            return txn.replace(name, df, file_format, partition_by)

    def append(
        self, name: str, df: DataFrame, file_format: FileFormat = PARQUET
    ) -> DataFrame:
        """Append ``df`` without rewriting existing files and return the new rows from storage."""
        with self.transaction() as txn:
            return txn.append(name, df, file_format)

    def compact(self, name: str, max_folders: int = 1) -> None:
        """Compact a table into one folder of large files if it has more than ``max_folders``.

        For partitioned tables, only partitions that exceed the limit are rewritten.
        """
        for partition, folder_count in Counter(
            map(_get_partition_value, self.folders(name))
        ).items():
            if folder_count > max_folders:
                partition_folders = [
                    folder
                    for folder in self.folders(name)
                    if _get_partition_value(folder) == partition
                ]
                df = PARQUET.read(self.spark, partition_folders, self.schema(name))
                with self.transaction() as txn:
                    txn.replace_part(name, partition, df)

    @contextmanager
    def transaction(
        self, unless_changed: Collection[str] = ()
    ) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit, or is discarded if the block fails.

        The commit also fails if a table in ``unless_changed`` was modified concurrently.
        """
        initial_folders = {name: self.folders(name) for name in unless_changed}
        txn = Transaction(self.spark, self.root)
        yield txn
        with self._lock:
            raise_if_cancelled()
            for name in initial_folders:
                if self.folders(name) != initial_folders[name]:
                    raise RuntimeError(
                        f"Another job wrote to '{name}'; run this one again"
                    )
            manifest = copy.deepcopy(self._current())
            for edit in txn.edits:
                edit(manifest)
            if self._held_back is None:
                self._next_commit().publish_text(json.dumps(manifest))
                self._next_version += 1
            else:
                self._held_back.edits += txn.edits
            self._listing = manifest

    @contextmanager
    def all_or_nothing(
        self, unless_changed: Collection[str] = ()
    ) -> Iterator[Warehouse]:
        """Yield a warehouse view whose transactions are published as one atomic commit on exit."""
        with self.transaction(unless_changed) as txn:
            self._current()
            view = copy.copy(self)
            view._held_back = txn
            yield view

    def _entry_of(self, name: str) -> dict:
        metadata = self._current()["tables"].get(name)
        if metadata is None:
            raise LookupError(f"No table '{name}' in {self.root}")
        return metadata

    def _next_commit(self) -> SharedPath:
        return SharedPath(
            self.spark, f"{self.root}/_commits/{self._next_version:012d}.json"
        )

    def _current(self) -> dict:
        with self._lock:
            while self._held_back is None and (commit := self._next_commit()).exists():
                self._listing = json.loads(commit.read_text())
                self._next_version += 1
            return self._listing


class Transaction:
    """A set of pending writes. Data files are written immediately but are invisible until commit."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self.edits: list[Callable[[dict], None]] = []

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        metadata, written_df = self._write(name, df, file_format, partition_by)
        self.edits.append(
            lambda manifest: manifest["tables"].update({name: copy.deepcopy(metadata)})
        )
        return written_df

    def append(
        self, name: str, df: DataFrame, file_format: FileFormat = PARQUET
    ) -> DataFrame:
        metadata, written_df = self._write(name, df, file_format, ())
        self._add(name, metadata)
        return written_df

    def append_in_parts(self, name: str, df: DataFrame, partition_expr: Column) -> None:
        """Append ``df`` partitioned by ``partition_expr`` so that readers can prune partitions."""
        (folder,) = self._write(
            name,
            df.withColumn(_PARTITION_COLUMN, partition_expr),
            PARQUET,
            [_PARTITION_COLUMN],
        )[0]["folders"]
        children = SharedPath(self._spark, f"{self._root}/{folder}").children()
        partition_folders = [
            f"{folder}/{child}" for child in children if _get_partition_value(child)
        ]
        self._add(name, _build_table_metadata(df.schema, PARQUET, partition_folders))

    def replace_part(self, name: str, partition: str | None, df: DataFrame) -> None:
        """Overwrite one partition with ``df``. Pass None to overwrite the unpartitioned rows."""

        def drop_partition(manifest: dict) -> None:
            metadata = manifest["tables"][name]
            metadata["folders"] = [
                folder
                for folder in metadata["folders"]
                if _get_partition_value(folder) != partition
            ]

        self.edits.append(drop_partition)
        if partition is None:
            self.append(name, df)
        else:
            self.append_in_parts(name, df, lit(partition))

    def _add(self, name: str, metadata: dict) -> None:
        def register_folders(manifest: dict) -> None:
            existing = manifest["tables"].get(name)
            if existing is None or not existing["folders"]:
                manifest["tables"][name] = copy.deepcopy(metadata)
            elif _get_table_signature(existing) == _get_table_signature(metadata):
                existing["folders"] += metadata["folders"]
            else:
                raise ValueError(
                    f"The rows appended to '{name}' do not have its columns"
                )

        self.edits.append(register_folders)

    def empty(self, name: str, schema: str | None = None) -> None:
        """Truncate a table. If ``schema`` is given, create or replace it as an empty table."""

        def truncate(manifest: dict) -> None:
            if schema is not None:
                manifest["tables"][name] = _build_table_metadata(
                    StructType.fromDDL(schema), PARQUET, []
                )
            elif name in manifest["tables"]:
                manifest["tables"][name]["folders"] = []

        self.edits.append(truncate)

    def label(self, name: str, text: str) -> None:
        self.edits.append(
            lambda manifest: manifest.setdefault("labels", {}).update({name: text})
        )

    def finish_batch(self, stream: str, batch_id: int) -> None:
        """Record ``batch_id`` as the stream's last committed batch as part of this transaction."""
        self.edits.append(
            lambda manifest: manifest["batches"].update({stream: batch_id})
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        file_format: FileFormat,
        partition_by: Sequence[str],
    ) -> tuple[dict, DataFrame]:
        folder = (
            f"{name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        )
        location = f"{self._root}/{folder}"
        file_format.write(df, location, partition_by)
        written_df = file_format.read(self._spark, [location], df.schema)
        return _build_table_metadata(df.schema, file_format, [folder]), written_df


def _build_table_metadata(
    schema: StructType, file_format: FileFormat, folders: list[str]
) -> dict:
    storage = {"format": file_format.name, "buckets": file_format.buckets}
    return {**storage, "schema": schema.jsonValue(), "folders": folders}


def _get_partition_value(folder: str) -> str | None:
    column, _, value = folder.rpartition("/")[2].partition("=")
    return value if column == _PARTITION_COLUMN else None


def _get_table_signature(metadata: dict) -> tuple[str, int, dict]:
    types = {field["name"]: field["type"] for field in metadata["schema"]["fields"]}
    return metadata["format"], metadata.get("buckets", 0), types
