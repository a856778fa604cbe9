"""Manually curated registry of known addresses, such as exchanges, routers and treasuries."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.expressions import column_map, aliased_columns, is_in
from ledgerloom.operators.lookups import lookup, chain_join_keys, only_in
from ledgerloom.operators.reshape import last_per_key
from ledgerloom.run import Inputs, Run
from ledgerloom.sources.schemas import SOURCE_SCHEMAS
from ledgerloom.sources.seeds import read_seed, write_seed
from ledgerloom.storage.scratch import new_scratch_path
from ledgerloom.storage.table import Table

REGISTRY = Table(
    "address_registry",
    """blockchain string, address string, category string, owner_name string, label_name string,
    data_marker string, added_on date, marker_collides boolean""",
    key=("blockchain", "address"),
)


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per address. Only hex is lower-cased, as base58 is case-sensitive."""
    address_expr = (
        "IF(trim(address) RLIKE '^0[xX]', lower(trim(address)), trim(address))"
    )
    normalised = entries.withColumns(column_map(address=address_expr))
    return last_per_key(normalised, REGISTRY.key, ["added_on", "entry_id"])


def flag_marker_collisions(registry: DataFrame) -> DataFrame:
    """Flag markers where one is a suffix of another, since a payload could match either."""
    suffixes = (
        registry.filter("data_marker IS NOT NULL")
        .selectExpr(
            *REGISTRY.key,
            "data_marker",
            "explode(sequence(0, length(data_marker))) AS n"
        )
        .selectExpr(*REGISTRY.key, "data_marker", "right(data_marker, n) AS ending")
    )
    ambiguous_suffixes = (
        suffixes.groupBy("blockchain", "ending")
        .agg(
            *aliased_columns(
                markers="count(*)", is_a_marker="bool_or(ending = data_marker)"
            )
        )
        .filter("is_a_marker AND markers > 1")
    )
    colliding_keys = (
        only_in(suffixes, ambiguous_suffixes, chain_join_keys("ending"))
        .select(*REGISTRY.key)
        .distinct()
    )
    flagged = lookup(registry, colliding_keys, REGISTRY.key, marker_collides="true")
    return flagged.fillna({"marker_collides": False})


def filter_by_category(registry: DataFrame, *categories: str) -> DataFrame:
    return registry.filter(is_in("category", categories))


def with_known(
    rows: DataFrame,
    registry: DataFrame,
    address: str,
    how: str = "left",
    **columns: str
) -> DataFrame:
    """Join to the registry on blockchain and ``address`` to add ``columns``."""
    return lookup(rows, registry, chain_join_keys(address, "address"), how, **columns)


def load_registry(inputs: Inputs) -> DataFrame:
    return inputs.history.shared(
        REGISTRY, lambda: get_latest_entries(inputs["known_addresses"])
    )


def address_registry(
    spark: SparkSession, source_dir: str, csv_path: str | None = None, **options
) -> DataFrame:
    """Build the registry of known addresses, with one row per blockchain and address.

    The source is a manually edited CSV, so addresses are normalised and deduplicated. Entries
    with ambiguous call-data markers are flagged.

    If ``csv_path`` is omitted, the ``known_addresses`` table is first exported to CSV.
    """
    run = Run(spark, source_dir, **options)
    if csv_path is None:
        csv_path = new_scratch_path(spark, "address-list")
        write_seed(run.source("known_addresses"), csv_path)
    entries = read_seed(spark, csv_path, SOURCE_SCHEMAS["known_addresses"])
    return run.replace(REGISTRY, flag_marker_collisions(get_latest_entries(entries)))
