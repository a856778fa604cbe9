"""Detect which days of a raw table have new rows, including late-arriving data.

A stored table records a snapshot of each of its sources: the file metadata and the row count per
day. Days whose count has changed since the snapshot must be recomputed. This requires neither an
ingestion timestamp in the rows nor a bound on their lateness.
"""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.functions.times import day_of
from ledgerloom.sources.tables import read_source, source_path
from ledgerloom.storage.files import HadoopFileSystem

# Manually maintained tables. Their rows aren't tied to a day and may be edited, so use a checksum.
REFERENCE_TABLES = ("token_listings", "known_addresses")


@dataclass(frozen=True)
class SourceSnapshot:
    """The state of a source at the time of a run.

    Attributes:
        files: The source's path, file count, size in bytes and modification time.
        counts: Row counts per day, or None if not computed.
        newest_file: Modification time of the newest file with counted rows, in microseconds.
    """

    files: dict[str, str | int]
    counts: dict[str, int] | None = None
    newest_file: int = 0


# The latest snapshot per path, so that jobs in the same schedule count each source only once.
_snapshot_cache: dict[str, SourceSnapshot] = {}


def time_column(name: str) -> str:
    return "price_minute" if name == "minute_prices" else "block_time"


class Source:
    """A raw table, pinned to the files that existed when it was opened."""

    def __init__(self, spark: SparkSession, source_dir: str, name: str):
        self.name = name
        self.mark = SourceSnapshot(get_file_state(spark, source_dir, name))
        self.rows = read_source(spark, source_dir, name)

    def count(self, previous: SourceSnapshot | None = None) -> SourceSnapshot:
        """Return the snapshot with row counts.

        If files have only been added since ``previous``, just the new files are scanned.
        """
        if self.mark.counts is None:
            file_state = self.mark.files
            snapshot = _snapshot_cache.get(file_state["path"])
            if not snapshot or snapshot.files != file_state:
                snapshot = self._continued(previous) or self._with_rows(
                    SourceSnapshot(file_state, {}), self.rows
                )
            self.mark = _snapshot_cache[file_state["path"]] = snapshot
        return self.mark

    def changes(self, previous: SourceSnapshot) -> set[str]:
        """Return the days whose row count has changed since ``previous``.

        For a reference table, the result is non-empty if its checksum has changed.
        """
        new_counts = self.count(previous).counts
        old_counts = previous.counts or {}
        if previous.files == self.mark.files:
            return set()
        return {
            day
            for day in {*new_counts, *old_counts}
            if new_counts.get(day) != old_counts.get(day)
        }

    def _continued(self, previous: SourceSnapshot | None) -> SourceSnapshot | None:
        file_state = self.mark.files
        if (
            not previous
            or previous.counts is None
            or previous.files["path"] != file_state["path"]
        ):
            return None
        if previous.files == file_state:
            return previous
        added_df = self.rows.filter(
            f"_metadata.file_modification_time > timestamp_micros({previous.newest_file})"
        )
        file_sizes = added_df.select(
            "_metadata.file_path", "_metadata.file_size"
        ).distinct()
        if (
            file_sizes.selectExpr("sum(file_size)").first()[0]
            != file_state["bytes"] - previous.files["bytes"]
        ):
            return None
        return self._with_rows(previous, added_df)

    def _with_rows(self, previous: SourceSnapshot, df: DataFrame) -> SourceSnapshot:
        day = f"string({day_of(time_column(self.name))})"
        count = "count(*)"
        if self.name in REFERENCE_TABLES:
            day = "'checksum'"
            count = f"sum(hash({', '.join(df.columns)}))"
        daily_stats = df.groupBy(*aliased_columns(day=day)).agg(
            *aliased_columns(
                count=count,
                written="unix_micros(max(_metadata.file_modification_time))",
            )
        )
        counts = Counter(previous.counts)
        latest_mtime = previous.newest_file
        for day, count, mtime in daily_stats.filter("day IS NOT NULL").collect():
            counts[day] += count
            latest_mtime = max(latest_mtime, mtime)
        return SourceSnapshot(
            self.mark.files, dict(sorted(counts.items())), latest_mtime
        )


def get_file_state(
    spark: SparkSession, source_dir: str, name: str
) -> dict[str, str | int]:
    path = source_path(source_dir, name)
    fs = HadoopFileSystem(spark, path)
    file_count, size = fs.usage(path)
    return {
        "path": path,
        "count": file_count,
        "bytes": size,
        "modified": fs.modified_at(path),
    }
