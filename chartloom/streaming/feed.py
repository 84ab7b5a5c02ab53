"""Shared streaming components: file sources, exactly-once micro-batches, and state tables.

Records can arrive years late and none may be dropped, so no watermark could ever evict Spark's
streaming state. The queries are therefore stateless. State is stored in warehouse tables instead,
and each batch's changes to those tables are committed together with its batch ID.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import trunc
from pyspark.sql.streaming import StreamingQuery

from chartloom.operators.joins import join_null_safe, filter_new_keys
from chartloom.runtime.filesystem import SharedPath
from chartloom.runtime.scratch import materialize, temporary_tables
from chartloom.sources.extract import SCHEMAS, Extract, filter_known_sources
from chartloom.sources.warehouse import Transaction, Warehouse

# Compaction threshold. Each batch adds a folder to every table or month partition it appends to.
MAX_APPENDED_FOLDERS = 128


class Feed(ABC):
    """Base class for streaming Parquet files from ``<inbox>/<table>`` into a warehouse.

    ``masters`` provides the static reference tables, such as the code maps. ``inbox`` defaults to
    a per-feed directory inside the warehouse.
    """

    name: str
    inputs: tuple[str, ...]
    appends_to: tuple[str, ...] = ()

    def __init__(
        self, masters: Extract, warehouse: Warehouse, inbox: str | None = None
    ):
        self.masters = masters
        self.warehouse = warehouse
        self.inbox = inbox or f"{warehouse.root}/_inbox/{self.name}"
        self.checkpoint = f"{warehouse.root}/_streams/{self.name}"

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the raw streams, given in ``inputs`` order, into the input of ``absorb``."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, transaction: Transaction) -> None:
        """Write one micro-batch's changes in the given transaction."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the result of all batches committed so far."""

    def start(
        self, *, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        By default it processes all available files and stops. With a trigger interval such as
        ``every="1 minute"`` it keeps running. ``max_files`` limits the files per batch and input.
        """
        for name in self.inputs:
            SharedPath(self.warehouse.spark, f"{self.inbox}/{name}").make_folder()
        reader = self.warehouse.spark.readStream.option("recursiveFileLookup", "true")
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        streams = [
            filter_known_sources(
                name, reader.schema(SCHEMAS[name]).parquet(f"{self.inbox}/{name}")
            )
            for name in self.inputs
        ]
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(self._commit)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark replays a batch if the query stopped between our commit and its checkpoint commit.
        if batch_id <= self.warehouse.last_batch(self.name):
            return
        with temporary_tables(
            self.warehouse.spark
        ), self.warehouse.transaction() as transaction:
            self.absorb(batch_df, transaction)
            transaction.finish_batch(self.name, batch_id)
        for table in self.appends_to:
            self.warehouse.compact(table, MAX_APPENDED_FOLDERS)


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table with one row per ``key``, using the associative aggregates ``folds``.

    Each batch appends one partial aggregate per key, and reads combine them, so the cost of a
    merge scales with the batch size rather than the table size. Once ``max_parts`` batches have
    accumulated, the next merge compacts them. With ``max_parts=1``, which suits small tables, the
    stored rows are always fully aggregated.
    """

    name: str
    key: tuple[str, ...]
    folds: Mapping[str, Callable[[str], Column]]
    max_parts: int = 64

    def fold(self, df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in self.folds.items()
        )
        return df.groupBy(*(key or self.key)).agg(*agg_exprs)

    def merge(
        self, warehouse: Warehouse, transaction: Transaction, df: DataFrame
    ) -> None:
        df = df.select(*self.key, *self.folds)
        if len(warehouse.folders(self.name)) < self.max_parts:
            transaction.append(self.name, self.fold(df))
        else:
            transaction.replace(
                self.name, self.fold(warehouse.read(self.name).unionByName(df))
            )

    def read(self, warehouse: Warehouse) -> DataFrame:
        stored_df = warehouse.read(self.name)
        return stored_df if self.max_parts == 1 else self.fold(stored_df)


@dataclass(frozen=True)
class DeduplicationStore:
    """A table of the distinct ``key`` values seen by a stream, partitioned by the month of ``day``.

    Rows with the same key must have the same day, so that reads and compaction can be limited to
    the month partitions present in a batch.
    """

    name: str
    key: tuple[str, ...]
    day: str

    def admit(
        self, warehouse: Warehouse, transaction: Transaction, batch_df: DataFrame
    ) -> DataFrame:
        """Record the batch's previously unseen keys and return its distinct rows with those keys.

        The batch is materialized so that Spark knows its size. A small batch is broadcast in the
        semi-join against the stored keys, which are then scanned without a shuffle.
        """
        month = trunc(self.day, "month").cast("string")
        deduped_df = materialize(batch_df.distinct())
        months = [row[0] for row in deduped_df.select(month).distinct().collect()]
        if (seen_keys_df := warehouse.find(self.name, months)) is not None:
            matched_df = join_null_safe(
                seen_keys_df, deduped_df.select(*self.key), self.key, "left_semi"
            )
            deduped_df = filter_new_keys(deduped_df, matched_df, self.key)
        new_keys_df = deduped_df.select(*self.key, month.alias("_month")).hint(
            "rebalance", "_month"
        )
        transaction.append_in_parts(self.name, new_keys_df.drop("_month"), month)
        return deduped_df
