"""Base classes and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmill.datasets import LINEAGE_COLUMNS, Dataset
from starmill.functions.columns import literal
from starmill.operators.merge import compact_table
from starmill.session import Scratch, configured, parallel_map
from starmill.sources.table import Table

# State grows with the number of keys, so use RocksDB to keep it on disk rather than on the heap.
STATE_STORE_CONFIG = (
    "spark.sql.streaming.stateStore.providerClass",
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
)


def read_version_stream(
    spark: SparkSession,
    input_path: str,
    dataset: Dataset,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream raw rows from Parquet files found recursively under ``input_path``.

    If ``batch_bytes`` is set, a backlog is processed in micro-batches of about that size.
    """
    reader = spark.readStream.schema(dataset.raw_schema).option(
        "recursiveFileLookup", True
    )
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(input_path)


class StreamJob(ABC):
    """Base class for a streaming job whose checkpoint and tables are stored under ``location``.

    Spark replays the last micro-batch after a failure, so ``apply`` must be idempotent.
    """

    # The datasets of the raw input streams passed to ``start``, in argument order.
    datasets: tuple[Dataset, ...] = ()
    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._tables: dict[str, Table] = {}
        self.result = self.table("result")

    def table(self, name: str) -> Table:
        if name not in self._tables:
            self._tables[name] = Table(self.spark, f"{self.location}/{name}")
        return self._tables[name]

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Trigger at interval ``every``, or stop once caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .foreachBatch(self.apply)
            .trigger(**trigger)
        )
        with configured(self.spark, *STATE_STORE_CONFIG):
            return writer.start()

    def tidy(self) -> None:
        """Run ``Table.tidy`` on the job's tables. Call only while the stream is stopped."""
        for table in self._tables.values():
            table.tidy()

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update ``result`` with one micro-batch."""


class HistoryJob(StreamJob):
    """A job that stores all row versions and recomputes only the results affected by a batch.

    A stream-stream join can neither wait indefinitely nor retract a result, and keyed state
    would hold all items of an order in one task. History tables avoid both problems.
    """

    def prepare(self, *streams: DataFrame) -> DataFrame:
        tagged_streams = (
            stream.selectExpr("*", f"{literal(dataset.name)} AS dataset")
            for dataset, stream in zip(self.datasets, streams, strict=True)
        )
        return reduce(_union_by_name, tagged_streams)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_dfs = parallel_map(
            self.spark, partial(self._record, batch_df, batch_id), self.datasets
        )
        self.update(dict(zip(self.datasets, new_dfs)), batch_id)

    @abstractmethod
    def update(self, new_rows: dict[Dataset, DataFrame], batch_id: int) -> None:
        """Process new rows, which have already been appended to the history tables."""

    def history(self, dataset: Dataset) -> DataFrame:
        return self.table(dataset.raw_table).read()

    def tidy(self) -> None:
        """Compact each history table by key range, then delete unreferenced folders."""
        for dataset in self.datasets:
            compact_table(self.table(dataset.raw_table), dataset.key)
        super().tidy()

    def _record(
        self, batch_df: DataFrame, batch_id: int, dataset: Dataset
    ) -> DataFrame:
        """Append and return the dataset's rows, committing the batch ID for idempotent replays."""
        table = self.table(dataset.raw_table)
        dataset_df = batch_df.filter(f"dataset = {literal(dataset.name)}")
        sorted_df = dataset_df.select(
            *dataset.columns, *LINEAGE_COLUMNS
        ).sortWithinPartitions(dataset.key)
        if table.notes().get("batch", -1) >= batch_id:
            return Scratch(self.spark).store(sorted_df)
        staged = table.stage(sorted_df)
        table.append(staged, {"batch": batch_id})
        return staged.read(self.spark)


def _union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)
