"""Token transfers bridged from one chain to another."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_KEY
from ledgerloom.functions.expressions import column_map, aliased_columns
from ledgerloom.functions.times import SECONDS_PER_HOUR, seconds_between, to_epoch
from ledgerloom.operators.lookups import lookup
from ledgerloom.operators.scans import next_non_null, with_running_aggregates
from ledgerloom.plans.prices.valuation import load_prices, with_value
from ledgerloom.plans.registries.tokens import load_tokens
from ledgerloom.run import Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.table import BY_MONTH, Table

BRIDGE_FLOWS = Table(
    "bridge_flows",
    """blockchain string, tx_hash string, evt_index int, block_time timestamp_ntz,
    transfer_id string, recipient string, source_chain string, source_tx_hash string,
    delay_seconds bigint, amount double, amount_usd double""",
    key=EVENT_KEY,
    partition_by=BY_MONTH,
)

DEPARTURE = "TransferSent"
ARRIVAL = "TransferBonded"
# Match window for a departure, relative to its arrival. It extends past the arrival to allow for
# clock skew between chains.
MAX_DAYS_BEFORE = 30
MAX_DAYS_AFTER = 1


def find_earliest_departures(arrivals: DataFrame, departures: DataFrame) -> DataFrame:
    """Return each matched arrival's key with the earliest ``departure`` in its match window.

    This is a forward as-of join. For every other chain that sent the transfer ID, an arrival gets a
    probe row at the start of its window, which is matched to the next departure on that chain. This
    avoids a many-to-many join on heavily reused IDs.
    """
    sources = departures.groupBy("transfer_id").agg(
        *aliased_columns(chains="collect_set(blockchain)")
    )
    probes = lookup(
        arrivals, sources, ["transfer_id"], "inner", chains="chains"
    ).selectExpr(
        *EVENT_KEY,
        "transfer_id",
        "explode(array_remove(chains, blockchain)) AS source_chain",
        f"block_time - INTERVAL {MAX_DAYS_BEFORE} DAYS AS moment",
        f"block_time + INTERVAL {MAX_DAYS_AFTER} DAYS AS deadline",
    )
    candidate_departures = departures.selectExpr(
        "transfer_id",
        "blockchain AS source_chain",
        "block_time AS moment",
        "struct(block_time, blockchain, tx_hash, evt_index) AS sent",
    )
    return (
        with_running_aggregates(
            probes.unionByName(candidate_departures, allowMissingColumns=True),
            ["transfer_id", "source_chain"],
            ["moment", "sent"],
            f"{to_epoch('moment')} div {SECONDS_PER_HOUR}",
            departure=next_non_null("sent"),
        )
        .filter("departure.block_time <= deadline")
        .groupBy(*EVENT_KEY)
        .agg(*aliased_columns(departure="min(departure)"))
    )


def match_arrivals(
    arrivals: DataFrame, departures: DataFrame, tokens: DataFrame, prices: DataFrame
) -> DataFrame:
    """Left join each arrival to its departure and add its USD value at arrival time."""
    return (
        lookup(
            arrivals,
            find_earliest_departures(arrivals, departures),
            EVENT_KEY,
            departure="departure",
        )
        .transform(with_value, tokens, prices)
        .withColumns(
            column_map(
                recipient="user_address",
                source_chain="departure.blockchain",
                source_tx_hash="departure.tx_hash",
                delay_seconds=seconds_between("departure.block_time", "block_time"),
            )
        )
    )


def bridge_flows(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Compute the source chain, delay and USD value of each bridge arrival.

    Arrivals with no matching departure are retained.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent(BRIDGE_FLOWS).widened(MAX_DAYS_AFTER)
    events = inputs.widened(MAX_DAYS_BEFORE).screened_events(DEPARTURE, ARRIVAL)
    transfer_events = materialize(parse_valid_events(events, DEPARTURE, ARRIVAL))
    departures = transfer_events.filter(f"event_name = '{DEPARTURE}'")
    arrivals = transfer_events.filter(
        f"event_name = '{ARRIVAL}' AND {inputs.in_window()}"
    )
    flows = match_arrivals(
        arrivals, departures, load_tokens(inputs), load_prices(inputs)
    )
    return run.merge(BRIDGE_FLOWS, flows)
