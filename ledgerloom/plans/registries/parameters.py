"""Flatten decoded event parameters, including fields that no schema declares."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_KEY
from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.functions.json_text import parse_json_members
from ledgerloom.operators.reshape import last_per_key
from ledgerloom.run import Run
from ledgerloom.storage.table import BY_MONTH, Table

PARAM_MEMBERS = Table(
    "event_param_members",
    """blockchain string, tx_hash string, evt_index int, member_name string,
    block_time timestamp_ntz, project string, event_name string, value_type string,
    text_value string, list_length int""",
    key=(*EVENT_KEY, "member_name"),
    partition_by=BY_MONTH,
)


def explode_event_params(events: DataFrame) -> DataFrame:
    """Return one row per event and JSON key, deduplicating keys and rows in one aggregation."""
    event_columns = (*EVENT_KEY, "block_time", "project", "event_name")
    members = events.selectExpr(
        *event_columns, f"posexplode({parse_json_members('params')}) AS (place, member)"
    )
    flattened = members.select(
        *event_columns,
        "place",
        *aliased_columns(
            member_name="member.name",
            value_type="member.type",
            text_value="IF(member.type = 'string', member.value, NULL)",
            list_length="IF(member.type = 'array', json_array_length(member.value), NULL)",
        ),
    )
    return last_per_key(flattened, PARAM_MEMBERS.key, ["place"])


def event_param_members(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """List each event's parameters with their JSON value types.

    This exposes schema drift: fields added by a protocol that no job reads yet. Events whose
    parameters are not a single JSON object produce no rows.
    """
    run = Run(spark, source_dir, **options)
    return run.report(PARAM_MEMBERS, explode_event_params(run.source("decoded_events")))
