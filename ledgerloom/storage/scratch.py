"""Scratch storage in the checkpoint directory shared by all executors."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import enable_adaptive_execution
from ledgerloom.storage.files import HadoopFileSystem

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The paths materialized within the innermost ``temporary_copies`` block.
_copies: ContextVar[list[str]] = ContextVar("copies")
# The shuffle cleanup settings saved by a session's open workspaces. They share this stack so that
# the last one to exit restores the original value, whatever order threads close them in.
_previous_cleanup_settings: WeakKeyDictionary[SparkSession, list[str]] = (
    WeakKeyDictionary()
)
_cleanup_lock = threading.Lock()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing has used yet, beneath ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_dir(spark)}/ledgerloom/{prefix}-{uuid.uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once for multiple consumers by writing them to scratch storage.

    Unlike a cache, the copy survives executor loss, gives the planner accurate size statistics and
    supports column pruning. It is deleted when the application exits, or by ``temporary_copies``.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    materialized_df = write_and_read_back(path, rows)
    _register_for_cleanup(spark, path)
    return materialized_df


def materialize_stages(
    rows: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the stages in order, materializing the output of each.

    Once a result is written, the previous result and the stage's temporary copies are deleted, so
    scratch storage holds at most two results regardless of the number of stages.
    """
    spark, previous_path = rows.sparkSession, None
    for stage in stages:
        path = new_scratch_path(spark, "stage")
        with temporary_copies(spark):
            rows = write_and_read_back(path, stage(rows))
        _register_for_cleanup(spark, path)
        if previous_path:
            HadoopFileSystem(spark, previous_path).remove(previous_path)
        previous_path = path
    return rows


def _register_for_cleanup(spark: SparkSession, path: str) -> None:
    HadoopFileSystem(spark, path).remove_at_exit(path)
    _copies.get([]).append(path)


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything that ``materialize`` wrote within the block."""
    token = _copies.set([])
    try:
        yield
    finally:
        for path in _copies.get():
            HadoopFileSystem(spark, path).remove(path)
        _copies.reset(token)


class Workspace:
    """A context manager for intermediate tables that are deleted on exit.

    Within the block, Spark splits skewed join partitions and deletes the shuffle files of each
    completed step, so a job only needs enough disk space for its largest step.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = new_scratch_path(spark, "work")
        self._files = HadoopFileSystem(spark, self._root)

    def __enter__(self) -> "Workspace":
        enable_adaptive_execution(self._spark)
        with _cleanup_lock:
            previous_setting = self._spark.conf.get(_SHUFFLE_CLEANUP)
            _previous_cleanup_settings.setdefault(self._spark, []).append(
                previous_setting
            )
            self._spark.conf.set(_SHUFFLE_CLEANUP, "true")
        return self

    def __exit__(self, *exc_info) -> None:
        with _cleanup_lock:
            self._spark.conf.set(
                _SHUFFLE_CLEANUP, _previous_cleanup_settings[self._spark].pop()
            )
        self._files.remove(self._root)

    def new_path(self) -> str:
        return f"{self._root}/{uuid.uuid4().hex}"

    def table(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialize ``rows`` for use only within the ``with`` block."""
        return write_and_read_back(self.new_path(), rows, **options)

    def bucketed_table(
        self, rows: DataFrame, num_buckets: int, key: str, **options: str
    ) -> DataFrame:
        """Like ``table``, but bucketed so that Spark can join and group by ``key`` without a shuffle.

        The catalog entry is only needed until the table is loaded; dropping it keeps the files.
        """
        table_name = f"ledgerloom_{uuid.uuid4().hex}"
        writer = rows.write.options(path=self.new_path(), **options)
        writer.bucketBy(num_buckets, key).saveAsTable(table_name, "parquet")
        try:
            return self._spark.table(table_name)
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def write_and_read_back(path: str, rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to a new directory with the given Parquet ``options``, and read them back."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Partitions on a lost executor are recomputed."""
    if rows.storageLevel.useMemory:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
