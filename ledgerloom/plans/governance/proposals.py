"""Vote tallies and outcomes for governance proposals."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_KEY, EVENT_ORDER
from ledgerloom.functions.amounts import (
    negate,
    to_token_units,
    wide_to_double,
    wide_sum,
)
from ledgerloom.functions.expressions import (
    column_map,
    literal,
    aliased_columns,
    struct_of,
    translate,
)
from ledgerloom.functions.times import to_epoch
from ledgerloom.operators.lookups import lookup
from ledgerloom.run import Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.table import BY_MONTH, Table

PROPOSALS = Table(
    "proposal_tally",
    """blockchain string, contract_address string, proposal_id string, weight_for double,
    weight_against double, weight_abstain double, voters bigint, top_voter string,
    top_voter_percentage double, proposal_status string""",
    key=("blockchain", "contract_address", "proposal_id"),
)
VOTES = Table(
    "proposal_votes",
    """blockchain string, tx_hash string, evt_index int, block_time timestamp_ntz,
    contract_address string, proposal_id string, voter string, choice string, votes double,
    votes_percentage double""",
    key=EVENT_KEY,
    partition_by=BY_MONTH,
)

# Maps a vote's support code to its choice.
CHOICES = {"0": "against", "1": "for", "2": "abstain"}


def tally_votes(events: DataFrame, run_time: datetime) -> DataFrame:
    """Aggregate votes per proposal and derive its status.

    A proposal passes if the weight in favour is positive and at least that of all other votes.
    """
    choice = translate("support", CHOICES)
    weight_exprs = {
        **{
            f"weight_{name}": f"IF({choice} = '{name}', weight, NULL)"
            for name in CHOICES.values()
        },
        "total": "weight",
        "lead": f"IF({choice} = 'for', weight, {negate('weight')})",
    }
    return (
        parse_valid_events(events, "ProposalCreated", "VoteCast", "ProposalCanceled")
        .withColumns(column_map(**weight_exprs))
        .groupBy(*PROPOSALS.key)
        .agg(
            *aliased_columns(
                **{name: wide_sum(name) for name in weight_exprs},
                end_time=f"""min_by(end_time, {struct_of(*EVENT_ORDER)})
                    FILTER (WHERE event_name = 'ProposalCreated')""",
                is_cancelled="bool_or(event_name = 'ProposalCanceled')",
                voters="count(DISTINCT voter)",
                top_weight="max(weight)",
                top_voter=f"""min_by(voter, struct({negate("weight")}, voter))
                    FILTER (WHERE event_name = 'VoteCast')""",
            )
        )
        .filter("end_time IS NOT NULL")
        .withColumns(
            column_map(
                **{name: to_token_units(wide_to_double(name)) for name in weight_exprs}
            )
        )
        .withColumns(
            column_map(
                top_voter_percentage=f"try_divide(100 * {to_token_units('top_weight')}, total)",
                proposal_status=f"""CASE WHEN is_cancelled THEN 'cancelled'
                    WHEN end_time > {to_epoch(literal(run_time))} THEN 'active'
                    WHEN total > 0 AND lead >= 0 THEN 'success' ELSE 'defeated' END""",
            )
        )
    )


def compute_vote_weights(events: DataFrame) -> DataFrame:
    """Compute each vote's weight and its percentage of the proposal's turnout.

    Votes with an unknown support code have a null ``choice`` but still count toward turnout.
    """
    votes = materialize(parse_valid_events(events, "VoteCast"))
    turnout = votes.groupBy(*PROPOSALS.key).agg(
        *aliased_columns(total=wide_sum("weight"))
    )
    return lookup(
        votes, turnout, PROPOSALS.key, turnout=wide_to_double("total")
    ).withColumns(
        column_map(
            choice=translate("support", CHOICES),
            votes=to_token_units("weight"),
            votes_percentage="try_divide(100 * double(weight), turnout)",
        )
    )


def proposal_tally(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Update the vote tally and status of each proposal.

    No event is emitted when a proposal closes, so every run re-evaluates all proposals.
    """
    run = Run(spark, source_dir, **options)
    return run.merge_changes(
        PROPOSALS, tally_votes(run.source("decoded_events"), run.run_time)
    )


def proposal_votes(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """List every vote with its share of the total weight cast on its proposal.

    The shares show how concentrated voting power is.
    """
    run = Run(spark, source_dir, **options)
    return run.report(VOTES, compute_vote_weights(run.source("decoded_events")))
