"""APY estimates for auto-compounding vaults."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_HEADER, EVENT_KEY, EVENT_ORDER
from ledgerloom.functions.expressions import column_map, over
from ledgerloom.functions.times import SECONDS_PER_YEAR, exact_seconds_between
from ledgerloom.operators.reshape import computed_once
from ledgerloom.operators.scans import with_trailing_values
from ledgerloom.plans.vaults.balances import VAULT_KEY
from ledgerloom.run import Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.table import BY_MONTH, Table

YIELDS = Table(
    "vault_yields",
    """blockchain string, tx_hash string, evt_index int, contract_address string,
    block_time timestamp_ntz, ratio double, apy double""",
    extra="block_number bigint",
    key=EVENT_KEY,
    partition_by=BY_MONTH,
)

LOOKBACK_STEPS = 25
MAX_APY = 999_999_999

_RATIO_COLUMNS = (*EVENT_HEADER, "contract_address", "ratio")


def compute_share_ratios(events: DataFrame) -> DataFrame:
    """Compute the vault's share price (deposits per share) at each reinvestment."""
    ratio_expr = "coalesce(try_divide(double(total_deposits), double(total_supply)), 1)"
    return (
        parse_valid_events(events, "Reinvest")
        .withColumns(column_map(ratio=ratio_expr))
        .select(*_RATIO_COLUMNS)
    )


def get_latest_ratios(stored_yields: DataFrame) -> DataFrame:
    """Return the latest ``LOOKBACK_STEPS`` ratios per vault, which its next yields depend on.

    Spark pushes the row number limit below the shuffle, so no task receives a vault's full history.
    """
    window_spec = over(VAULT_KEY, [f"{column} DESC" for column in EVENT_ORDER])
    ranked_df = stored_yields.selectExpr(
        *_RATIO_COLUMNS, f"row_number() {window_spec} AS age"
    )
    return ranked_df.filter(f"age <= {LOOKBACK_STEPS}").drop("age")


def annualise_yields(ratios: DataFrame) -> DataFrame:
    """Annualise recent growth per step, weighting each step twice as much as the previous one."""
    step_expr = f"""IF(before.ratio > 0 AND after.ratio > 0, struct(
        after.ratio / before.ratio AS growth,
        {exact_seconds_between("before.block_time", "after.block_time")} AS gap), NULL)"""
    next_ratios_expr = f"slice(recent, 2, {LOOKBACK_STEPS})"
    steps_expr = f"array_compact(zip_with(recent, {next_ratios_expr}, (before, after) -> {step_expr}))"

    def weighted_mean(field: str) -> str:
        weighted_values = f"transform(steps, (step, i) -> step.{field} * pow(2, i + 1))"
        total_weight = "pow(2, size(steps) + 1) - 2"
        return f"try_divide(aggregate({weighted_values}, 0D, (a, b) -> a + b), {total_weight})"

    apy_expr = f"least(pow(growth, {SECONDS_PER_YEAR} / gap) - 1, {MAX_APY})"
    return (
        with_trailing_values(
            ratios,
            VAULT_KEY,
            EVENT_ORDER,
            LOOKBACK_STEPS + 1,
            recent="struct(ratio, block_time)",
        )
        .transform(computed_once, steps=steps_expr)
        .withColumns(
            column_map(growth=weighted_mean("growth"), gap=weighted_mean("gap"))
        )
        .withColumns(column_map(apy=f"IF(gap > 0, {apy_expr}, NULL)"))
    )


def vault_yields(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Estimate each vault's APY at every reinvestment, weighted toward recent reinvestments.

    Incremental runs resume from the stored ratios and timestamps of each vault.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent(YIELDS)
    previous_ratios_df = get_latest_ratios(inputs.stored_before_window())
    ratios_df = materialize(
        previous_ratios_df.union(compute_share_ratios(inputs["decoded_events"]))
    )
    return run.merge(YIELDS, annualise_yields(ratios_df).filter(inputs.in_window()))
