"""Forward and reverse resolution between domain names and addresses."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_HEADER, EVENT_ORDER, ZERO_ADDRESS
from ledgerloom.functions.expressions import literal
from ledgerloom.operators.reshape import last_per_key
from ledgerloom.run import Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.storage.table import Table

NAME_RECORDS = Table(
    "name_records_latest",
    """blockchain string, node string, domain_name string, address string,
    block_time timestamp_ntz, tx_hash string, changes bigint""",
    key=("blockchain", "node"),
)
ADDRESS_NAMES = Table(
    "name_records_by_address",
    """blockchain string, address string, domain_name string, node string,
    block_time timestamp_ntz, tx_hash string, names bigint""",
    key=("blockchain", "address"),
)


def get_latest_name_records(events: DataFrame) -> DataFrame:
    """Return the latest record for each name across all resolver contracts."""
    changes = parse_valid_events(events, "AddressChanged").selectExpr(
        *EVENT_HEADER, "node", "name AS domain_name", "address"
    )
    return last_per_key(changes, NAME_RECORDS.key, EVENT_ORDER, changes="count(*)")


def get_latest_name_per_address(records: DataFrame) -> DataFrame:
    """Return the latest name that still resolves to each address."""
    active_records = records.filter(f"address != {literal(ZERO_ADDRESS)}")
    return last_per_key(
        active_records, ADDRESS_NAMES.key, EVENT_ORDER, names="count(*)"
    )


def name_records_latest(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Resolve each registered name to its current address.

    A name's address can be updated at any time; ``changes`` counts the records for that name.
    """
    run = Run(spark, source_dir, **options)
    return run.report(
        NAME_RECORDS, get_latest_name_records(run.source("decoded_events"))
    )


def name_records_by_address(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Select the display name for each address that has a name record.

    This reverse lookup is used to label addresses in reports.
    """
    run = Run(spark, source_dir, **options)
    return run.report(
        ADDRESS_NAMES,
        get_latest_name_per_address(
            get_latest_name_records(run.source("decoded_events"))
        ),
    )
