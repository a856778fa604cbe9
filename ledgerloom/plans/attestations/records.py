"""On-chain attestation records and their payload schemas."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_KEY, EVENT_ORDER
from ledgerloom.functions.amounts import parse_raw_amount
from ledgerloom.functions.expressions import column_map, aliased_columns
from ledgerloom.functions.json_text import parse_json_object, extract_json_value
from ledgerloom.functions.times import from_epoch
from ledgerloom.operators.lookups import lookup, only_in
from ledgerloom.operators.reshape import computed_once, first_per_key
from ledgerloom.run import Inputs, Run
from ledgerloom.sources.events import parse_valid_events
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.table import BY_MONTH, Table

ATTESTATIONS = Table(
    "attestations",
    """blockchain string, tx_hash string, evt_index int, block_time timestamp_ntz, uid string,
    schema_uid string, attester string, recipient string, is_revocable boolean, raw_data string,
    expiration_time timestamp_ntz, revocation_time timestamp_ntz, attestation_state string""",
    extra="contract_address string",
    key=EVENT_KEY,
    partition_by=BY_MONTH,
)
SCHEMA_FIELDS = Table(
    "attestation_schema_fields",
    "blockchain string, schema_uid string, field_index int, data_type string, field_name string",
    key=("blockchain", "schema_uid", "field_index"),
)

_ATTESTATION_ID = ("blockchain", "contract_address", "uid")
_REQUEST_FIELDS = {
    "revocable": "variant",
    "data": "variant",
    "expirationTime": "string",
}


def parse_attestations(events: DataFrame) -> DataFrame:
    """Parse ``Attested`` events and extract their request fields.

    The request data is either a JSON object or a JSON-encoded string. Reading it as a string
    yields the same JSON text in both cases.
    """
    request_data_json = f"{parse_json_object('request', {'data': 'string'})}.data"
    return (
        parse_valid_events(events, "Attested")
        .transform(
            computed_once, terms=parse_json_object(request_data_json, _REQUEST_FIELDS)
        )
        .select(
            *EVENT_KEY,
            "block_time",
            "contract_address",
            "uid",
            "schema_uid",
            "attester",
            "recipient",
            *aliased_columns(
                is_revocable=extract_json_value("terms.revocable", "boolean"),
                raw_data=extract_json_value("terms.data"),
                expiration_time=from_epoch(
                    parse_raw_amount("terms.expirationTime"), lowest=1
                ),
            ),
        )
    )


def with_revocation_status(
    attestation_records: DataFrame, revocations: DataFrame
) -> DataFrame:
    """Add each attestation's revocation time and state. Only the issuing contract can revoke it."""
    first_revocations = revocations.groupBy(*_ATTESTATION_ID).agg(
        *aliased_columns(revoked_at="min(block_time)")
    )
    return lookup(
        attestation_records,
        first_revocations,
        _ATTESTATION_ID,
        revocation_time="revoked_at",
    ).withColumns(
        column_map(attestation_state="IF(revocation_time IS NULL, 'valid', 'revoked')")
    )


def parse_schema_fields(events: DataFrame) -> DataFrame:
    """Parse the 'type name' field declarations in each schema's first registration.

    Malformed declarations are dropped but still count towards ``field_index``.
    """
    schemas = parse_valid_events(events, "SchemaRegistered").selectExpr(
        "blockchain", "uid AS schema_uid", *EVENT_ORDER, "schema"
    )
    return (
        first_per_key(schemas, ["blockchain", "schema_uid"], EVENT_ORDER)
        .selectExpr(
            "blockchain",
            "schema_uid",
            "posexplode(split(schema, ',')) AS (position, piece)",
        )
        .withColumns(column_map(words="split(trim(piece), ' ')"))
        .filter("size(words) = 2")
        .withColumns(
            column_map(
                field_index="position + 1", data_type="words[0]", field_name="words[1]"
            )
        )
    )


def load_attestations(inputs: Inputs) -> DataFrame:
    """Load attestations, materialized for reuse. Revocation status may not be included."""
    return inputs.shared(
        ATTESTATIONS, lambda: materialize(parse_attestations(inputs["decoded_events"]))
    )


def load_schema_fields(inputs: Inputs) -> DataFrame:
    history = inputs.history
    return history.shared(
        SCHEMA_FIELDS, lambda: parse_schema_fields(history["decoded_events"])
    )


def attestations(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Upsert attestations with their request fields and revocation status.

    An incremental refresh also updates previously stored attestations that were newly revoked.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent(ATTESTATIONS)
    events = inputs.screened_events("Attested", "Revoked")
    revocations = parse_valid_events(
        run.source("decoded_events") if inputs.since else events, "Revoked"
    )
    new_attestations = parse_attestations(events)
    newly_revoked = only_in(
        inputs.stored_before_window(),
        revocations.filter(inputs.in_window()),
        _ATTESTATION_ID,
    )
    updates = new_attestations.union(newly_revoked.select(*new_attestations.columns))
    return run.merge(ATTESTATIONS, with_revocation_status(updates, revocations))


def attestation_schema_fields(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """List the typed fields that each attestation schema declares.

    Schemas are free text, so declarations that don't match 'type name' are skipped.
    """
    run = Run(spark, source_dir, **options)
    return run.merge_changes(
        SCHEMA_FIELDS, load_schema_fields(run.history(SCHEMA_FIELDS))
    )
