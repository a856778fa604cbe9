"""Job run context: source and output locations, and the incremental processing window."""

import dataclasses
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import TX_KEY
from ledgerloom.functions.expressions import literal, is_in
from ledgerloom.functions.times import day_of
from ledgerloom.operators.lookups import lookup, only_in
from ledgerloom.session import enable_adaptive_execution
from ledgerloom.sources.arrivals import (
    REFERENCE_TABLES,
    SourceSnapshot,
    Source,
    get_file_state,
    time_column,
)
from ledgerloom.sources.events import get_malformed_events
from ledgerloom.storage.scratch import materialize, new_scratch_path
from ledgerloom.storage.stored import Check, StoredTable
from ledgerloom.storage.table import Table

# Jobs never read the system clock, so results are reproducible. A scheduler passes its own time.
DEFAULT_RUN_TIME = datetime(2024, 3, 3, 12)
# Days that a refresh recomputes even without new rows, to pick up corrections and reference data.
DEFAULT_LOOKBACK_DAYS = 5

# Token, pool and address metadata. These sources are always read in full, regardless of the window.
_FULL_READ_SOURCES = (*REFERENCE_TABLES, "pool_creations")


class Run:
    """The settings that every job accepts as ``**options``, and the reads and writes that use them.

    Args:
        source_dir: Directory of raw tables.
        output_dir: Directory of output tables. A job builds its table in full if it doesn't exist,
            and otherwise refreshes it. Defaults to a new directory in ``spark.checkpoint.dir``.
        run_time: Logical time of the run, in UTC.
        lookback_days: Minimum number of days before the run date that a refresh recomputes.
        full_refresh: Rebuild the job's tables from the full history.
        arrived_only: Exclude rows that arrived after the run time, to replay a past schedule.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        output_dir: str | None = None,
        run_time: datetime = DEFAULT_RUN_TIME,
        lookback_days: int | None = None,
        full_refresh: bool = False,
        arrived_only: bool = False,
    ):
        enable_adaptive_execution(spark)
        self.spark = spark
        self.source_dir = str(source_dir).rstrip("/")
        self.run_time = run_time
        self.lookback_days = lookback_days
        self.full_refresh = full_refresh
        self.arrived_only = arrived_only
        self.output_dir = str(output_dir or new_scratch_path(spark, "tables")).rstrip(
            "/"
        )
        self._keeps_reports = output_dir is not None
        self._identity = {
            "run_time": run_time.isoformat(),
            "source_dir": self.source_dir,
            "arrived_only": arrived_only,
        }
        self._sources: dict[str, Source] = {}
        self._follows_arrivals = False
        self._is_refresh = False

    @property
    def run_date(self) -> date:
        return self.run_time.date()

    def at(self, run_time: datetime) -> "Run":
        """Return a run over the same directories with a different run time."""
        directories = self.source_dir, self.output_dir
        return Run(
            self.spark,
            *directories,
            run_time,
            self.lookback_days,
            False,
            self.arrived_only,
        )

    def backfill(self, table: Table, days_before: Iterable[int]) -> list["Run"]:
        """Return the runs that ``table`` missed at the ``days_before`` offsets, then this run."""
        if self.full_refresh:
            return [self]
        last_run = self.last_run_time(table) or datetime.min
        scheduled_times = sorted(
            self.run_time - timedelta(days=days) for days in days_before
        )
        return [
            *(self.at(run_time) for run_time in scheduled_times if run_time > last_run),
            self,
        ]

    def source(self, name: str) -> DataFrame:
        df = self._open(name).rows
        if not self.arrived_only or name in _FULL_READ_SOURCES:
            return df
        arrival_column = "loaded_at" if "loaded_at" in df.columns else "block_time"
        return df.filter(f"{arrival_column} <= {literal(self.run_time)}")

    def stored(self, table: Table, **metadata: object) -> StoredTable:
        """Return the stored table. Each write records the run, its sources and ``metadata``."""
        return StoredTable(
            self.spark, self.output_dir, table, lambda: self._notes() | metadata
        )

    def is_current(self, table: Table) -> bool:
        """Return whether ``table`` was written for this run time and its sources are unchanged.

        If so, its sources are registered with this run. A full refresh accepts only tables that
        were built in full.
        """
        version = self.stored(table).version()
        if not version or not self._identity.items() <= version.notes.items():
            return False
        if self.full_refresh and version.notes["is_refresh"]:
            return False
        snapshots = version.notes["sources"]
        if any(
            get_file_state(self.spark, self.source_dir, source_name)
            != snapshots[source_name]["files"]
            for source_name in snapshots
        ):
            return False
        for name in snapshots:
            self._open(name)
        return True

    def is_due(self, table: Table) -> bool:
        """Return whether a job resuming after an interruption still needs to write ``table``."""
        return self.full_refresh or not self.is_current(table)

    def last_notes(self, table: Table) -> dict:
        """Return the previous run's metadata, or an empty dict if ``table`` needs a full build."""
        version = None if self.full_refresh else self.stored(table).version()
        return version.notes if version else {}

    def last_run_time(self, table: Table) -> datetime | None:
        """Return the previous run's time, or None if ``table`` needs a full build."""
        metadata = self.last_notes(table)
        return datetime.fromisoformat(metadata["run_time"]) if metadata else None

    def history(self, table: Table) -> "Inputs":
        """Return inputs for building ``table`` from the full history."""
        return Inputs(self, table)

    def scheduled(self, table: Table, days: int) -> "Inputs":
        """Return the full history on the first run, and only the lookback window on later runs.

        Late rows older than the window are never picked up. The window starts at midnight. If daily
        runs were skipped, it starts where the first skipped run's window would have.
        """
        last_run = self.last_run_time(table)
        if last_run is None:
            return self.history(table)
        self._is_refresh = True
        lookback = timedelta(
            days=days if self.lookback_days is None else self.lookback_days
        )
        first_pending_date = min(self.run_date, last_run.date() + timedelta(days=1))
        return Inputs(
            self,
            table,
            since=_start_of_day(min(first_pending_date - lookback, last_run.date())),
        )

    def recent_days(
        self, table: Table, days: int = DEFAULT_LOOKBACK_DAYS, also: Iterable[date] = ()
    ) -> "Inputs":
        """Return inputs for the lookback window plus every older date with new source rows.

        Use this for tables whose dates are independent. Pass any extra dates that need recomputing
        in ``also``.
        """
        self._follows_arrivals = True
        window = self.scheduled(table, days)
        if window.since is None:
            return window
        changes_by_source = self._changed_days(table)
        changed_day_starts = map(
            _start_of_day, set(also).union(*changes_by_source.values())
        )
        starts = [
            *sorted(start for start in changed_day_starts if start < window.since),
            window.since,
        ]
        # A late-arriving pool creation turns its swaps into trades, so recompute every day since.
        earliest_pool_change = min(
            map(_start_of_day, changes_by_source.get("pool_creations", ())),
            default=window.since,
        )
        starts = [start for start in starts if start <= earliest_pool_change]
        gaps = ((start + timedelta(days=1), end) for start, end in pairwise(starts))
        return Inputs(
            self, table, starts[0], tuple(gap for gap in gaps if gap[0] < gap[1])
        )

    def recent(self, table: Table, days: int = DEFAULT_LOOKBACK_DAYS) -> "Inputs":
        """Return inputs for the lookback window, extended to the earliest date with new rows."""
        return dataclasses.replace(self.recent_days(table, days), gaps=())

    def after_newest(self, table: Table) -> "Inputs":
        """Return inputs from the table's high-water mark date, or from an earlier changed date."""
        inputs = self.recent(table, days=0)
        if inputs.since is None:
            return inputs
        max_date_expr = day_of(f"max({table.time_column})")
        max_date = self.stored(table).read().selectExpr(max_date_expr).first()[0]
        return Inputs(
            self, table, since=max_date and min(_start_of_day(max_date), inputs.since)
        )

    def lists_changed(self, table: Table) -> bool:
        """Return whether a reference table used by ``table`` has changed since its last write."""
        snapshots = self.last_notes(table).get("sources", {})
        return any(
            self._open(name).changes(SourceSnapshot(**snapshots[name]))
            for name in REFERENCE_TABLES
            if name in snapshots
        )

    def build(
        self,
        table: Table,
        load: Callable[["Inputs"], DataFrame],
        checks: Sequence[Check] = (),
    ) -> None:
        """Build ``table`` from the full history, unless an interrupted attempt already did."""
        if self.is_due(table):
            self.stored(table).replace(load(self.history(table)), checks)

    def replace(
        self, table: Table, rows: DataFrame, checks: Sequence[Check] = ()
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back."""
        self.stored(table).replace(rows, checks)
        return self.read(table)

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        retire: str = "false",
        checks: Sequence[Check] = (),
    ) -> DataFrame:
        """Upsert ``rows`` into the table by key and read it back."""
        if self.full_refresh:
            return self.replace(table, rows, checks)
        self.stored(table).merge(rows, retire, checks)
        return self.read(table)

    def merge_changes(
        self,
        table: Table,
        rows: DataFrame,
        since: datetime | None = None,
        checks: Sequence[Check] = (),
    ) -> DataFrame:
        """Like ``merge``, for mostly unchanged rows. Unchanged partitions are not rewritten."""
        if self.last_run_time(table):
            rows = table.conform(rows).exceptAll(self.stored(table).read(since))
        return self.merge(table, rows, checks=checks)

    def insert_new(
        self, table: Table, rows: DataFrame, by: Sequence[str] | None = None
    ) -> DataFrame:
        """Insert the rows that are not already in the table and read it back."""
        if self.full_refresh:
            return self.replace(table, rows)
        self.stored(table).insert_new(rows, by)
        return self.read(table)

    def report(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return a result that no later run depends on, storing it only if ``output_dir`` was given."""
        if self._keeps_reports:
            return self.replace(table, rows)
        return table.without_extra(table.conform(rows))

    def read(self, table: Table) -> DataFrame:
        return table.without_extra(self.stored(table).read())

    def _open(self, name: str) -> Source:
        if name not in self._sources:
            self._sources[name] = Source(self.spark, self.source_dir, name)
        return self._sources[name]

    def _notes(self) -> dict:
        snapshots = {
            name: dataclasses.asdict(
                source.count() if self._follows_arrivals else source.mark
            )
            for name, source in self._sources.items()
        }
        return self._identity | {"is_refresh": self._is_refresh, "sources": snapshots}

    def _changed_days(self, table: Table) -> dict[str, set[date]]:
        """Map each source of ``table`` to the dates with rows that the last run didn't process."""
        metadata = self.last_notes(table)
        changes_by_source = {}
        loaded_after_last_run = f"loaded_at > {literal(self.last_run_time(table))}"
        for name in metadata.get("sources", {}).keys() - REFERENCE_TABLES:
            snapshot = SourceSnapshot(**metadata["sources"][name])
            df = self.source(name)
            changes_by_source[name] = set(
                map(date.fromisoformat, self._open(name).changes(snapshot))
            )
            if metadata["arrived_only"] and "loaded_at" in df.columns:
                changed_dates_df = (
                    df.filter(loaded_after_last_run)
                    .selectExpr(day_of(time_column(name)))
                    .distinct()
                )
                changes_by_source[name].update(
                    day for (day,) in changed_dates_df.collect()
                )
        return changes_by_source


def _start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min)


@dataclasses.dataclass(frozen=True)
class Inputs:
    """The input data for building ``target``, limited to a time window in an incremental refresh.

    The window starts at ``since`` and excludes ``gaps``, each a half-open ``[start, end)`` range.
    """

    run: Run
    target: Table
    since: datetime | None = None
    gaps: tuple[tuple[datetime, datetime], ...] = ()

    def __getitem__(self, name: str) -> DataFrame:
        df = self.run.source(name)
        if self.since and name not in _FULL_READ_SOURCES:
            return df.filter(self.in_window(time_column(name)))
        return df

    @property
    def history(self) -> "Inputs":
        """The same inputs without the window filter."""
        return dataclasses.replace(self, since=None, gaps=())

    def unless_lists_changed(self) -> "Inputs":
        """Use the full history if a reference table changed, as that can affect rows of any age."""
        return self.history if self.run.lists_changed(self.target) else self

    def widened(self, days: int) -> "Inputs":
        """Return the same inputs with the window starting ``days`` days earlier."""
        return dataclasses.replace(
            self, since=self.since and self.since - timedelta(days=days)
        )

    def in_window(self, column: str = "block_time") -> str:
        """Return a SQL predicate that is true when ``column`` falls within the window."""
        gap_filters = [
            f"({column} < {literal(start)} OR {column} >= {literal(end)})"
            for start, end in self.gaps
        ]
        return (
            " AND ".join([f"{column} >= {literal(self.since)}", *gap_filters])
            if self.since
            else "true"
        )

    def events(self, *names: str) -> DataFrame:
        """Materialize the named protocol events so that multiple consumers share one scan."""
        return materialize(self["decoded_events"].filter(is_in("event_name", names)))

    def screened_events(self, *names: str, or_else: str = "NULL") -> DataFrame:
        """Like ``events``, but also upsert malformed events into the target's quarantine table."""
        events_df = self.events(*names)
        self.run.merge(
            self.target.quarantine,
            get_malformed_events(events_df, *names, or_else=or_else),
        )
        return events_df

    def transactions_of(self, rows: DataFrame) -> DataFrame:
        """Return the window's transactions, plus older ones for any ``rows`` with no match in it."""
        transactions_df = self["chain_transactions"]
        if self.since is None:
            return transactions_df
        unmatched_df = materialize(
            lookup(rows.select(*TX_KEY), transactions_df, TX_KEY, "left_anti")
        )
        if unmatched_df.isEmpty():
            return transactions_df
        historical_df = self.history["chain_transactions"].filter(
            f"NOT ({self.in_window()})"
        )
        return transactions_df.union(only_in(historical_df, unmatched_df, TX_KEY))

    def touched(
        self, rows: DataFrame, keys: Sequence[str], column: str = "block_time"
    ) -> DataFrame:
        """Return the full history of every key that has a row in the window."""
        return (
            only_in(rows, rows.filter(self.in_window(column)), keys)
            if self.since
            else rows
        )

    def carried(self, table: Table) -> DataFrame:
        """Return the rows written to ``table`` by previous runs, or no rows in a full build."""
        return self.run.stored(table).read().filter(literal(self.since is not None))

    def stored_before_window(self) -> DataFrame:
        """Return the target's rows outside the window, which this run may use as starting state."""
        return self.carried(self.target).filter(
            f"NOT ({self.in_window(self.target.time_column)})"
        )

    def shared(self, table: Table, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read another job's table if it is up to date for this run; otherwise compute it."""
        if table != self.target and self.run.is_current(table):
            df = self.run.stored(table).read(self.since)
            return df.filter(self.in_window(table.time_column)) if self.gaps else df
        return compute()

    def reusable(
        self, table: Table, load: Callable[["Inputs"], DataFrame]
    ) -> DataFrame:
        """Like ``shared``, but materialize a computed result for repeated reads."""
        return self.shared(table, lambda: materialize(table.conform(load(self))))
