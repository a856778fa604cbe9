"""Helpers for reading raw tables as streams and writing streams to stored tables."""

import json
import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.run import Run
from ledgerloom.sources.schemas import SOURCE_SCHEMAS
from ledgerloom.sources.tables import source_path
from ledgerloom.storage.files import HadoopFileSystem
from ledgerloom.storage.table import Table

FILES_PER_BATCH = 1_000
# Approximate number of files, and of micro-batches, used to replay a single-file table.
REPLAY_FILES, REPLAY_BATCHES = 4, 2


def open_stream(
    run: Run,
    name: str,
    files_per_batch: int | None = None,
    session: SparkSession | None = None,
) -> DataFrame:
    """Read a raw table as a stream with its declared schema, using the run's session by default.

    A folder is monitored for new files. A single file is treated as a static snapshot and replayed.
    """
    if run.full_refresh:
        raise ValueError("a stream can't start over in place; give it a new output_dir")
    snapshot = run.source(name)
    path = source_path(run.source_dir, name)
    if HadoopFileSystem(run.spark, path).is_folder(path):
        batch_size = FILES_PER_BATCH
    else:
        path = _prepare_replay_folder(run, name, snapshot)
        file_count = len(HadoopFileSystem(run.spark, path).matching(path, "part-*"))
        batch_size = math.ceil(file_count / REPLAY_BATCHES)
    reader = (session or run.spark).readStream.schema(SOURCE_SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_batch or batch_size).parquet(
        path
    )


def _prepare_replay_folder(run: Run, name: str, snapshot: DataFrame) -> str:
    """Split the snapshot into files once, so restarts see the same files, and return the folder."""
    source_file = source_path(run.source_dir, name)
    fingerprint = [
        source_file,
        HadoopFileSystem(run.spark, source_file).modified_at(source_file),
    ]
    fs = HadoopFileSystem(run.spark, run.output_dir)
    replays_dir = f"{run.output_dir}/replays"
    if not fs.matching(replays_dir, f"{name}.json"):
        folder = f"{replays_dir}/{name}-{uuid.uuid4().hex}"
        rows_per_file = math.ceil(snapshot.count() / REPLAY_FILES)
        snapshot.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        fs.publish_text(
            f"{replays_dir}/{name}.json",
            json.dumps({"folder": folder, "origin": fingerprint}),
        )
    manifest = json.loads(fs.read_text(f"{replays_dir}/{name}.json"))
    if manifest["origin"] != fingerprint:
        raise ValueError(
            f"{source_file} isn't the file that was replayed; add new rows as new files"
        )
    return manifest["folder"]


def start_stream(
    run: Run,
    table: Table,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Run ``process_batch`` on each available micro-batch, checkpointing under the table's path.

    Spark replays an interrupted batch on restart, so ``process_batch`` must be idempotent.
    """
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{run.stored(table).path}/stream")
        .trigger(availableNow=True)
        .start()
    )


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all streaming queries to finish. If one fails, stop the others."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
