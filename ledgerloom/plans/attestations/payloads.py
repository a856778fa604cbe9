"""Heuristic decoding of attestation field values from 32-byte payload words."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import EVENT_KEY
from ledgerloom.functions.expressions import column_map, aliased_columns, over
from ledgerloom.functions.payloads import ADDRESS_BYTES, WORD_BYTES
from ledgerloom.operators.lookups import lookup, chain_join_keys
from ledgerloom.plans.attestations.records import load_attestations, load_schema_fields
from ledgerloom.run import Run
from ledgerloom.storage.table import BY_MONTH, Table

ATTESTATION_FIELDS = Table(
    "attestation_fields",
    """blockchain string, tx_hash string, evt_index int, field_index int, uid string,
    data_type string, field_name string, decoded_value string""",
    extra="block_time timestamp_ntz",
    key=(*EVENT_KEY, "field_index"),
    partition_by=BY_MONTH,
)

# Words below this limit are treated as integers, or as payload offsets if divisible by 64.
INT_LIMIT = 10**18
OFFSET_MULTIPLE = 64

_WORD_DIGITS = 2 * WORD_BYTES
_ADDRESS_DIGITS = 2 * ADDRESS_BYTES

# For equal-length hex strings, lexicographic order matches numeric order.
_KIND_EXPR = f"""CASE
    WHEN word <= '{1:0{_WORD_DIGITS}x}' THEN 'bool'
    WHEN word < '{INT_LIMIT:0{_WORD_DIGITS}x}' THEN 'int'
    WHEN word RLIKE '^([2-6][0-9a-f]|7[0-9a-e])+(00)*$' THEN 'string'
    WHEN word < '{16**_ADDRESS_DIGITS:0{_WORD_DIGITS}x}' THEN 'address'
    ELSE 'bytes32' END"""
_TEXT_EXPR = f"""CASE kind
    WHEN 'bool' THEN string(endswith(word, '1'))
    WHEN 'int' THEN conv(right(word, 16), 16, 10)
    WHEN 'string' THEN trim(TRAILING chr(0) FROM string(unhex(word)))
    WHEN 'address' THEN concat('0x', right(word, {_ADDRESS_DIGITS}))
    ELSE concat('0x', word) END"""


def decode_payload_values(attestation_records: DataFrame) -> DataFrame:
    """Decode consecutive words of the same inferred type (``kind``) into a single ``value``.

    ``turn`` is the value's ordinal among values of that type. Offsets and string length prefixes
    are encoding metadata and are dropped.
    """
    word_window = over(EVENT_KEY, ["position"])
    words = (
        f"regexp_extract_all(lower(substring(raw_data, 3)), '.{{{_WORD_DIGITS}}}', 0)"
    )
    is_offset = f"try_cast(text AS bigint) % {OFFSET_MULTIPLE} = 0"
    return (
        attestation_records.filter(
            r"raw_data RLIKE r'^0x[0-9a-fA-F]*\z' AND length(raw_data) % 2 = 0"
        )
        .selectExpr(*EVENT_KEY, f"posexplode({words}) AS (position, word)")
        .withColumns(column_map(kind=_KIND_EXPR, text=_TEXT_EXPR))
        .withColumns(
            column_map(
                starts_run=f"NOT kind <=> lag(kind) {word_window}",
                is_framing=f"kind = 'int' AND ({is_offset} OR lead(kind) {word_window} <=> 'string')",
            )
        )
        .withColumns(column_map(run=f"count_if(starts_run) {word_window}"))
        .filter("NOT is_framing")
        .groupBy(*EVENT_KEY, "kind", "run")
        .agg(
            *aliased_columns(
                value="array_join(sort_array(collect_list(struct(position, text))).text, '')"
            )
        )
        .withColumns(
            column_map(turn=f"row_number() {over([*EVENT_KEY, 'kind'], ['run'])}")
        )
    )


def map_values_to_fields(
    attestation_records: DataFrame, schema_fields: DataFrame
) -> DataFrame:
    """Join the k-th schema field of each type to the k-th payload value of that type."""
    type_window = over(["blockchain", "schema_uid", "kind"], ["field_index"])
    ranked_fields = schema_fields.withColumns(
        column_map(kind="IF(contains(data_type, 'int'), 'int', data_type)")
    ).withColumns(column_map(turn=f"row_number() {type_window}"))
    field_columns = {
        name: name
        for name in ("field_index", "data_type", "field_name", "kind", "turn")
    }
    fields = lookup(
        attestation_records,
        ranked_fields,
        chain_join_keys("schema_uid"),
        "inner",
        **field_columns,
    )
    return lookup(
        fields,
        decode_payload_values(attestation_records),
        [*EVENT_KEY, "kind", "turn"],
        decoded_value="value",
    )


def attestation_fields(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Decode each attestation's payload into field values on a best-effort basis.

    Payloads often don't conform to their schema, so values are matched by inferred type rather
    than by position.
    """
    run = Run(spark, source_dir, **options)
    inputs = run.recent(ATTESTATION_FIELDS)
    fields = map_values_to_fields(load_attestations(inputs), load_schema_fields(inputs))
    return run.merge(ATTESTATION_FIELDS, fields)
