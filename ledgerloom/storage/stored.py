"""Overwrite, upsert, append and compaction operations for stored tables."""

import dataclasses
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import column_map
from ledgerloom.operators.reshape import last_per_key
from ledgerloom.sources.schemas import SchemaError, declared_types
from ledgerloom.sources.tables import create_literal_df
from ledgerloom.storage.files import HadoopFileSystem
from ledgerloom.storage.scratch import persisted
from ledgerloom.storage.table import Table
from ledgerloom.storage.versions import (
    WRITE_COLUMN,
    Partition,
    Version,
    read_latest_version,
    partition_of,
    publish_version,
)

log = logging.getLogger(__name__)

# A data quality check that runs before a version is published and raises if the table is invalid.
Check = Callable[[DataFrame], None]

SMALL_FILE_BYTES = 16 * 2**20
_WRITERS_PER_PARTITION = 8
# An append-only table is compacted once any partition exceeds this number of appends.
MAX_APPENDS = 24

_COMPACTION_WRITE_ID = "compaction"
_COMPACTED_FOLDER = f"{WRITE_COLUMN}={_COMPACTION_WRITE_ID}"


class SchemaDriftError(SchemaError):
    """Raised when a batch is rejected because its columns differ from the stored table's."""

    def __init__(self, table_name: str, added: Sequence[str], missing: Sequence[str]):
        super().__init__(
            f"{table_name}: the batch adds {list(added)} and lacks {list(missing)}"
        )
        self.added, self.missing = added, missing


class StoredTable:
    """A versioned Parquet table that supports one writer at a time and any number of readers.

    Writes are atomic and never modify or delete existing files. ``notes`` returns the metadata to
    record with each version that this object publishes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table: Table,
        notes: Callable[[], dict] = dict,
    ):
        self.table = table
        self.path = f"{root}/{table.name}"
        self._spark = spark
        self._data = f"{self.path}/data"
        self._files = HadoopFileSystem(spark, self.path)
        self._notes = notes

    def version(self) -> Version | None:
        """Return the latest published version, or None if there is none yet."""
        return read_latest_version(self._files, self.path)

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read all rows, or only those at or after ``since``. An unwritten table reads as empty."""
        version = self._current()
        folders = [
            f for f in version.folders if self.table.reaches(partition_of(f), since)
        ]
        return self._resolved(self._scan(version, folders, since))

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the given days from a table that is partitioned by day."""
        version = self._current()
        date_index = self.table.partition_by.index("block_date")
        requested_days = set(map(date.isoformat, days))
        return self._scan(
            version,
            [
                f
                for f in version.folders
                if partition_of(f)[date_index] in requested_days
            ],
        )

    def replace(self, rows: DataFrame, checks: Sequence[Check] = ()) -> None:
        """Overwrite the entire table with ``rows``."""
        current = self.version()
        base = self._empty_version(current.number if current else 0)
        self._publish(base, self._write_batch(self.table.conform(rows)), checks)

    def append(self, rows: DataFrame) -> None:
        base, batch_df = self._align(rows)
        self._extend(base, self._write_batch(batch_df))

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``."""
        base, batch_df = self._align(rows)
        written = self._write_batch(batch_df)
        self._publish(
            base, base.folders_outside(set(map(partition_of, written))) + written
        )

    def insert_new(self, rows: DataFrame, by: Sequence[str] | None = None) -> None:
        """Append the rows not already in the table, matching on ``by`` (default: the table key)."""
        base, batch_df = self._align(rows)
        if not base.folders:
            self._publish(base, self._write_batch(batch_df))
            return
        with persisted(batch_df):
            existing_df = self._scan(base, base.folders_in(self._partitions(batch_df)))
            new_df = _null_safe_filter_join(
                batch_df, existing_df, by or self.table.key, "left_anti"
            )
            written = self._write_batch(new_df)
        self._extend(base, written)

    def merge(
        self, rows: DataFrame, retire: str = "false", checks: Sequence[Check] = ()
    ) -> None:
        """Upsert ``rows`` by the table key.

        Existing rows that match the ``retire`` predicate are also deleted. Only the affected
        partitions are rewritten. A table with ``newest_by`` uses merge-on-read instead, unless
        ``retire`` or ``checks`` is given: rows are appended and supersede older ones at read time.
        """
        base, batch_df = self._align(rows)
        if self.table.newest_by and retire == "false" and not checks:
            self._extend(base, self._write_batch(batch_df))
            return
        if not base.folders or retire == "true":
            self._publish(base, self._write_batch(batch_df), checks)
            return
        with persisted(batch_df):
            affected_partitions = self._partitions(
                batch_df
            ) | self._partitions_losing_rows(base, batch_df, retire)
            existing_df = self._scan(base, base.folders_in(affected_partitions)).filter(
                f"({retire}) IS NOT TRUE"
            )
            merged_df = _null_safe_filter_join(
                existing_df, batch_df, self.table.key, "left_anti"
            ).unionByName(batch_df)
            written = self._write(merged_df) if affected_partitions else []
        self._publish(base, base.folders_outside(affected_partitions) + written, checks)

    def compact(self, small_file_bytes: int = SMALL_FILE_BYTES) -> None:
        """Rewrite changed partitions that have multiple files averaging under ``small_file_bytes``."""
        version = self._current()
        changed_partitions = {
            partition_of(f)
            for f in version.folders
            if not f.startswith(_COMPACTED_FOLDER)
        }
        file_counts, sizes = Counter(), Counter()
        for folder in version.folders_in(changed_partitions):
            file_count, size = self._files.usage(f"{self._data}/{folder}")
            file_counts[partition_of(folder)] += file_count
            sizes[partition_of(folder)] += size
        fragmented_partitions = {
            partition
            for partition, file_count in file_counts.items()
            if file_count > 1 and sizes[partition] < file_count * small_file_bytes
        }
        if fragmented_partitions:
            df = self._resolved(
                self._scan(version, version.folders_in(fragmented_partitions))
            )
            written = self._write(df, writers=1, label=_COMPACTION_WRITE_ID)
            self._publish(
                version, version.folders_outside(fragmented_partitions) + written
            )

    def _extend(self, base: Version, written: list[str]) -> None:
        folders = base.folders + written
        self._publish(base, folders)
        if max(Counter(map(partition_of, folders)).values(), default=0) > MAX_APPENDS:
            self.compact()

    def _resolved(self, rows: DataFrame) -> DataFrame:
        if not self.table.newest_by:
            return rows
        return last_per_key(rows, self.table.key, [self.table.newest_by]).select(
            *rows.columns
        )

    def _current(self) -> Version:
        return self.version() or self._empty_version()

    def _empty_version(self, number: int = 0) -> Version:
        return Version(number, declared_types(self.table.stored_schema), folders=[])

    def _align(self, rows: DataFrame) -> tuple[Version, DataFrame]:
        """Return the base version and the batch, with schemas aligned per the drift policy."""
        base = self._current()
        batch_df = self.table.conform(rows)
        declared = declared_types(self.table.stored_schema)
        added = [name for name in declared if name not in base.columns]
        missing = [name for name in base.columns if name not in declared]
        type_mismatches = [
            name
            for name, dtype in declared.items()
            if base.columns.get(name, dtype) != dtype
        ]
        if type_mismatches:
            raise SchemaError(
                f"{self.table.name}: {type_mismatches} changed type; refresh it in full"
            )
        if not added and not missing:
            return base, batch_df
        if self.table.on_drift == "fail":
            raise SchemaDriftError(self.table.name, added, missing)
        if self.table.on_drift == "ignore":
            null_columns = {
                name: f"CAST(NULL AS {base.columns[name]})" for name in missing
            }
            return base, batch_df.drop(*added).withColumns(column_map(**null_columns))
        synced_version = dataclasses.replace(base, columns=declared)
        if missing:
            # Rewrite the old files, or a dropped column's values would reappear if it were re-added.
            rewritten = self._write(self._scan(synced_version, synced_version.folders))
            synced_version = dataclasses.replace(synced_version, folders=rewritten)
        return synced_version, batch_df

    def _partitions(self, rows: DataFrame) -> set[Partition]:
        """Collect the distinct partition values of ``rows``: one small record per partition."""
        if not self.table.partition_by:
            return set() if rows.isEmpty() else {()}
        derived = self.table.derived_partitions()
        partition_exprs = (
            f"string({derived.get(name, name)})" for name in self.table.partition_by
        )
        return set(map(tuple, rows.selectExpr(*partition_exprs).distinct().collect()))

    def _partitions_losing_rows(
        self, base: Version, batch_df: DataFrame, retire: str
    ) -> set[Partition]:
        partitions = set()
        if retire != "false":
            partitions |= self._partitions(
                self._scan(base, base.folders).filter(retire)
            )
        if self.table.keys_move:
            existing_df = self._scan(base, base.folders)
            partitions |= self._partitions(
                _null_safe_filter_join(
                    existing_df, batch_df, self.table.key, "left_semi"
                )
            )
        return partitions

    def _scan(
        self, version: Version, folders: Sequence[str], since: datetime | None = None
    ) -> DataFrame:
        columns = version.columns.items()
        ddl = ", ".join(f"{name} {dtype}" for name, dtype in columns)
        if not folders:
            return create_literal_df(self._spark, ddl)
        reader = self._spark.read.schema(ddl).option("basePath", self._data)
        df = reader.parquet(*(f"{self._data}/{folder}" for folder in folders))
        if since:
            df = df.filter(self.table.since(since))
        # Partition paths don't distinguish empty strings from nulls. Partition columns are never
        # null, so restore the empty string.
        return df.selectExpr(
            *(
                (
                    f"coalesce({name}, '') AS {name}"
                    if dtype == "string" and name in self.table.partition_by
                    else name
                )
                for name, dtype in columns
            )
        )

    def _write_batch(self, rows: DataFrame) -> list[str]:
        if not self.table.rebalance:
            return self._write(rows, writers=None)
        return self._write(
            rows, _WRITERS_PER_PARTITION if self.table.partition_by else None
        )

    def _write(
        self,
        rows: DataFrame,
        writers: int | None = _WRITERS_PER_PARTITION,
        label: str = "load",
    ) -> list[str]:
        """Write ``rows`` to a new, unpublished location and return the directories written.

        Each partition is hashed across ``writers`` tasks, which Spark then coalesces or splits by
        size. If ``writers`` is None, the rows are written without a shuffle.
        """
        partition_by = self.table.partition_by
        if derived := self.table.derived_partitions():
            rows = rows.withColumns(column_map(**derived))
        if writers:
            salt = column_map(
                _writer=f"pmod(xxhash64({', '.join(self.table.key)}), {writers})"
            )
            rows = (
                rows.withColumns(salt)
                .hint("rebalance", *partition_by, *salt)
                .drop(*salt)
            )
        write_id = f"{label}-{uuid.uuid4().hex}"
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(
            f"{self._data}/{WRITE_COLUMN}={write_id}",
            partitionBy=list(partition_by) or None,
        )
        return self._files.matching(self._data, self._folder_pattern(write_id))

    def _folder_pattern(self, write_id: str) -> str:
        partition_globs = (f"{column}=*" for column in self.table.partition_by)
        return "/".join([f"{WRITE_COLUMN}={write_id}", *partition_globs])

    def _publish(
        self, base: Version, folders: list[str], checks: Sequence[Check] = ()
    ) -> None:
        version = Version(
            base.number + 1, base.columns, folders, base.notes | self._notes()
        )
        if checks:
            staged_df = self._scan(version, folders)
            for check in checks:
                check(staged_df)
        publish_version(self._files, self.path, version)
        log.info("published version %d of %s", version.number, self.path)


def _null_safe_filter_join(
    rows: DataFrame, other: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Filter ``rows`` with a semi or anti join, using null-safe equality on the join keys."""
    other_keys_df = other.selectExpr(*(f"{key} AS _other_{key}" for key in join_keys))
    return rows.join(
        other_keys_df,
        F.expr(" AND ".join(f"{k} <=> _other_{k}" for k in join_keys)),
        how,
    )
