"""Streaming ingestion of file drops as they arrive."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from starmill.ingestion.loader import ingest_folder
from starmill.sources.filesystem import FileSystem, base_name
from starmill.sources.table import Contents
from starmill.sources.warehouse import Warehouse
from starmill.streaming.job import StreamJob

# Marker file, containing any text, that the sender writes last to signal that a drop is complete.
READY_FILE = "READY"

_DROP_RESULT_SCHEMA = (
    "drop string, run_id string, rows_loaded bigint, error_message string"
)


def mark_ready(spark: SparkSession, folder: str) -> None:
    FileSystem(spark, folder).write_new(f"{folder}/{READY_FILE}", b"complete\n")


def read_ready_drops(spark: SparkSession, landing_area: str) -> DataFrame:
    """Return a stream of the ``READY`` marker files in the landing area's folders.

    Streaming the CSV files directly would pick up partially written files, and would identify
    them by path, whereas the loader identifies them by content.
    """
    return spark.readStream.text(f"{landing_area}/*/{READY_FILE}", wholetext=True)


class DropIngestion(StreamJob):
    """Ingests each complete drop once, in name order; ``result`` lists the processed drops.

    If a drop contains a bad file, the error is recorded and the stream continues.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, f"{warehouse.location}/streams/drops")
        self.warehouse = warehouse
        if not self.result.exists():
            self.result.replace(Contents(_DROP_RESULT_SCHEMA))

    def prepare(self, markers_df: DataFrame) -> DataFrame:
        return markers_df.select("_metadata.file_path")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        folders = [
            unquote(uri).removesuffix(f"/{READY_FILE}") for (uri,) in batch_df.collect()
        ]
        pending = {base_name(folder): folder for folder in folders}
        drops_df = self.result.read().select("drop")
        processed = {
            name
            for (name,) in drops_df.filter(drops_df["drop"].isin(*pending)).collect()
        }
        for name in sorted(pending.keys() - processed):
            run = ingest_folder(self.warehouse, pending[name])
            result_row = (name, run.run_id, run.rows_loaded, run.error)
            self.result.append(self.result.stage_few([result_row], _DROP_RESULT_SCHEMA))
        self.warehouse.publish_raw()
