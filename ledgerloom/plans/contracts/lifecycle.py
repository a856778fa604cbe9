"""Self-destructed contracts."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import TRACE_ORDER
from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.operators.lookups import only_in
from ledgerloom.operators.reshape import last_per_key
from ledgerloom.operators.scans import next_non_null, with_running_aggregates
from ledgerloom.plans.contracts.lineage import CONTRACT_KEY
from ledgerloom.run import Inputs, Run
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.table import Table

SELF_DESTRUCTS = Table(
    "self_destructed_contracts",
    """blockchain string, contract_address string, created_time timestamp_ntz,
    created_tx_hash string, destructed_time timestamp_ntz, destructed_tx_hash string,
    is_same_tx boolean, is_recreated boolean""",
    key=CONTRACT_KEY,
    time_column="destructed_time",
)


def extract_lifecycle_events(traces: DataFrame) -> DataFrame:
    """Return the successful contract creation and self-destruct traces."""
    return traces.filter(
        "success AND trace_type IN ('create', 'suicide') AND contract_address IS NOT NULL"
    ).selectExpr(
        *CONTRACT_KEY,
        *TRACE_ORDER,
        "block_time",
        "trace_type = 'create' AS is_creation",
    )


def pair_destructions(events: DataFrame) -> DataFrame:
    """Pair each address's latest destroyed deployment with the first self-destruct after it."""
    destroyed_history = materialize(
        only_in(events, events.filter("NOT is_creation"), CONTRACT_KEY)
    )
    lifecycles = with_running_aggregates(
        destroyed_history,
        CONTRACT_KEY,
        TRACE_ORDER,
        destruction=next_non_null("IF(is_creation, NULL, struct(block_time, tx_hash))"),
        is_recreated=next_non_null("IF(is_creation, true, NULL)"),
    ).filter("is_creation AND destruction IS NOT NULL")
    return last_per_key(lifecycles, CONTRACT_KEY, TRACE_ORDER).select(
        *CONTRACT_KEY,
        *aliased_columns(
            created_time="block_time",
            created_tx_hash="tx_hash",
            destructed_time="destruction.block_time",
            destructed_tx_hash="destruction.tx_hash",
            is_same_tx="tx_hash = destruction.tx_hash",
            is_recreated="is_recreated IS TRUE",
        ),
    )


def load_self_destructs(inputs: Inputs) -> DataFrame:
    return inputs.shared(
        SELF_DESTRUCTS,
        lambda: pair_destructions(extract_lifecycle_events(inputs["chain_traces"])),
    )


def self_destructed_contracts(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """List self-destructed contracts and flag those that were redeployed.

    Redeployment can replace the code at an address. An incremental run reprocesses only the
    addresses with new traces.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.after_newest(SELF_DESTRUCTS)
    events = inputs.touched(
        extract_lifecycle_events(run.source("chain_traces")), CONTRACT_KEY
    )
    return run.merge(SELF_DESTRUCTS, pair_destructions(events))
