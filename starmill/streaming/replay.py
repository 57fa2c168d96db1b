"""Replay stored history through a streaming job for backfills or testing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.datasets import Dataset
from starmill.session import parallel_map, create_scratch_folder
from starmill.sources.filesystem import FileSystem, compressed_parquet_writer
from starmill.streaming.job import StreamJob, read_version_stream


def replay(
    job: StreamJob, histories: dict[Dataset, DataFrame], num_waves: int = 3
) -> None:
    """Replay the rows in ``num_waves`` batches (waves), restarting the job between them.

    Rows are hash-partitioned into waves, so versions arrive out of order.
    """
    spark = job.spark
    folder = create_scratch_folder(spark, "replay")
    fs = FileSystem(spark, folder)

    def prepare_stream(dataset: Dataset) -> DataFrame:
        history_df = histories[dataset]
        input_path = f"{folder}/inbox/{dataset.name}"
        waves_df = history_df.selectExpr("*", f"pmod(xxhash64(*), {num_waves}) AS wave")
        compressed_parquet_writer(waves_df).partitionBy("wave").parquet(
            f"{folder}/waiting/{dataset.name}"
        )
        # Write an empty file so that even an empty history triggers a micro-batch.
        history_df.filter("false").write.parquet(input_path)
        return read_version_stream(spark, input_path, dataset)

    streams = parallel_map(spark, prepare_stream, histories)
    for wave in range(num_waves):
        for dataset in histories:
            partition_path = f"{folder}/waiting/{dataset.name}/wave={wave}"
            if fs.exists(partition_path):
                fs.move(partition_path, f"{folder}/inbox/{dataset.name}/{wave}")
        job.start(*streams).awaitTermination()
