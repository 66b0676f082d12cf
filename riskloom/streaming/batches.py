"""Process a delivered table in micro-batches using a streaming file source."""

from __future__ import annotations

import glob
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from riskloom.schema import TABLE_DDL
from riskloom.session import freeing_staged_tables
from riskloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_file_stream(
    warehouse: Warehouse,
    table: str,
    stream_name: str,
    process_batch: Callable[[Warehouse, DataFrame], None],
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> Warehouse:
    """Run ``process_batch`` on the files of ``table`` that this stream has not processed yet.

    Returns once all available files are processed; with a trigger ``interval`` such as ``"1 minute"``
    it keeps polling for new files. The checkpoint is stored in the warehouse. On restart, Spark replays
    the interrupted batch, so ``process_batch`` must be idempotent.

    Each batch receives the latest warehouse snapshot and is retried if another job commits concurrently.
    Tables staged by the batch are released afterwards. Returns the final warehouse snapshot.
    """

    def process_batch_with_retry(batch_df: DataFrame, batch_id: int) -> None:
        while True:
            snapshot = warehouse.reopened()
            try:
                with freeing_staged_tables(snapshot.spark):
                    return process_batch(snapshot, batch_df)
            except FileExistsError:
                if warehouse.reopened().version == snapshot.version:
                    raise
                log.info(
                    "another job committed during batch %d, which is applied again",
                    batch_id,
                )

    path = warehouse.delivered_path(table)
    if path is None:
        raise FileNotFoundError(f"no files of {table!r} have been delivered")
    if not warehouse.files.is_folder(path):
        # The file source requires a directory or a glob, so convert a single file path to a glob.
        path = f"{glob.escape(path[:-1])}[{path[-1]}]"

    reader = warehouse.spark.readStream.schema(TABLE_DDL[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(path)
        .writeStream.foreachBatch(process_batch_with_retry)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{stream_name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return warehouse.reopened()
