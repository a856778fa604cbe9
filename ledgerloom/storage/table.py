"""Declarative definition of an output table."""

from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame

from ledgerloom.chains import EVENT_KEY
from ledgerloom.functions.expressions import literal
from ledgerloom.functions.times import day_of, month_of
from ledgerloom.sources.schemas import declared_types, validate_schema

DriftPolicy = Literal["fail", "ignore", "sync_all_columns"]

BY_DAY = ("block_date",)
BY_MONTH = ("block_month",)
BY_MONTH_DAY = ("block_month", "block_date")
BY_CHAIN = ("blockchain",)
BY_CHAIN_MONTH = ("blockchain", "block_month")
BY_CHAIN_PROJECT_MONTH = ("blockchain", "project", "block_month")
BY_MONTH_CHAIN_PROJECT = ("block_month", "blockchain", "project")

_CALENDAR_PARTITIONS = {"block_date": day_of, "block_month": month_of}


@dataclass(frozen=True)
class Table:
    """A table's name, schema, key and storage layout.

    Attributes:
        schema: The columns that the job returns, as DDL.
        key: The columns that uniquely identify a row, compared with null-safe equality.
        partition_by: Non-null partition columns. ``block_date`` and ``block_month`` are derived if
            they aren't declared.
        time_column: The column used for derived calendar partitions and lookback windows.
        extra: Columns that are stored for later runs and other jobs, but not returned.
        keys_move: Whether an update can move an existing key to a different partition.
        newest_by: The ordering column for merge-on-read. If set, a key may be stored many times,
            and reads return the row with the highest value.
        on_drift: How an incremental write handles drift between the stored and declared schemas.
        rebalance: Whether new rows are shuffled into a few files per partition. If not, they are
            written by the tasks that produced them, in their existing order.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    time_column: str = "block_time"
    extra: str = ""
    keys_move: bool = False
    newest_by: str | None = None
    on_drift: DriftPolicy = "fail"
    rebalance: bool = True

    @property
    def stored_schema(self) -> str:
        return f"{self.schema}, {self.extra}" if self.extra else self.schema

    @property
    def quarantine(self) -> "Table":
        """The quarantine table for events rejected from this table."""
        return Table(
            f"{self.name}_quarantine",
            """blockchain string, tx_hash string, evt_index int, block_time timestamp_ntz,
            reason string, payload string""",
            key=EVENT_KEY,
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` against the stored schema and select the stored columns."""
        validate_schema(df.schema, self.stored_schema, self.name)
        return df.selectExpr(*declared_types(self.stored_schema))

    def without_extra(self, df: DataFrame) -> DataFrame:
        return df.drop(*declared_types(self.extra)) if self.extra else df

    def derived_partitions(self) -> dict[str, str]:
        """Map the partition columns that exist only in directory names to their SQL expressions."""
        return {
            name: _CALENDAR_PARTITIONS[name](self.time_column)
            for name in self.partition_by
            if name not in declared_types(self.stored_schema)
        }

    def reaches(self, partition: tuple[str, ...], start: datetime | None) -> bool:
        """Return whether a partition, given as string values, can hold rows at or after ``start``."""
        if start is None:
            return True
        lower_bounds = {
            "block_date": start.date(),
            "block_month": start.date().replace(day=1),
        }
        values = zip(self.partition_by, partition)
        return all(
            value >= lower_bounds[name].isoformat()
            for name, value in values
            if name in lower_bounds
        )

    def since(self, start: datetime) -> str:
        """Build a SQL predicate for rows at or after ``start`` that enables partition pruning."""
        predicates = [f"{self.time_column} >= {literal(start)}"]
        predicates += [
            f"{name} >= {truncate(literal(start))}"
            for name, truncate in _CALENDAR_PARTITIONS.items()
            if name in self.partition_by
        ]
        return " AND ".join(predicates)
