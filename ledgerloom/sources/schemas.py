"""Declared schemas of the raw tables, and schema validation helpers."""

from functools import cache

from pyspark.sql.types import StructType

SOURCE_SCHEMAS = {
    "chain_blocks": """
        block_hash string, blockchain string, block_number bigint, block_time timestamp_ntz,
        miner string, gas_used bigint, base_fee_per_gas bigint, blob_base_fee bigint,
        withdrawals array<struct<
            withdrawal_index: bigint, validator_index: bigint, address: string, amount_gwei: bigint
        >>,
        blobs array<struct<blob_index: int, commitment: binary, body: binary>>""",
    "chain_transactions": """
        tx_hash string, blockchain string, block_number bigint, block_time timestamp_ntz,
        tx_index int, from_address string, to_address string, value_raw decimal(38,0),
        gas_limit bigint, gas_used bigint, gas_price bigint, priority_fee_per_gas bigint,
        l1_fee bigint, success boolean, call_data binary, blob_hashes array<string>,
        loaded_at timestamp_ntz""",
    "chain_traces": """
        tx_hash string, blockchain string, block_number bigint, block_time timestamp_ntz,
        tx_index int, trace_index int, trace_address array<bigint>, trace_type string,
        call_type string, from_address string, to_address string, contract_address string,
        value_raw decimal(38,0), success boolean, call_data binary, byte_code binary,
        method_signature string""",
    "token_events": """
        tx_hash string, blockchain string, block_number bigint, block_time timestamp_ntz,
        evt_index int, contract_address string, token_standard string, event_name string,
        from_address string, to_address string, amount_raw string, token_id string,
        token_ids array<string>, amounts_raw array<string>, approved boolean,
        loaded_at timestamp_ntz""",
    "pool_creations": """
        pool_address string, blockchain string, project string, pool_version string,
        factory_address string, token0 string, token1 string, fee_ppm int, amount_decimals int,
        tx_hash string, block_number bigint, block_time timestamp_ntz, evt_index int""",
    "swap_events": """
        tx_hash string, blockchain string, block_number bigint, block_time timestamp_ntz,
        evt_index int, contract_address string, sender string, recipient string,
        amount0_in string, amount1_in string, amount0_out string, amount1_out string,
        amount0 string, amount1 string, tick int, loaded_at timestamp_ntz""",
    "decoded_events": """
        tx_hash string, blockchain string, block_number bigint, block_time timestamp_ntz,
        evt_index int, contract_address string, project string, event_name string, params string,
        loaded_at timestamp_ntz""",
    "balance_readings": """
        wallet_address string, blockchain string, block_number bigint, block_time timestamp_ntz,
        token_standard string, token_address string, token_id string, balance_raw string,
        loaded_at timestamp_ntz""",
    "program_transactions": """
        tx_id string, block_slot bigint, block_time timestamp_ntz, tx_index int, signer string,
        success boolean, account_keys array<string>,
        instructions array<struct<
            outer_index: int, inner_index: int, program_id: string, action_name: string,
            from_account: string, to_account: string, mint: string, amount: bigint
        >>,
        log_messages array<string>,
        account_activity array<struct<
            address: string, mint: string, owner_address: string, pre_balance: bigint,
            post_balance: bigint
        >>""",
    "minute_prices": """
        price_minute timestamp_ntz, blockchain string, contract_address string, symbol string,
        decimals int, price double, loaded_at timestamp_ntz""",
    "token_listings": """
        listing_id bigint, blockchain string, contract_address string, token_standard string,
        symbol string, decimals int, token_name string, list_source string,
        created_at timestamp_ntz""",
    "known_addresses": """
        entry_id bigint, blockchain string, address string, category string, owner_name string,
        label_name string, data_marker string, added_on date""",
}


class SchemaError(ValueError):
    """Raised when a table's columns don't match its declared schema."""


def get_column_types(schema: StructType) -> dict[str, str]:
    """Map column names to type strings, so that comparisons ignore nullability."""
    return {field.name: field.dataType.simpleString() for field in schema}


@cache
def declared_types(ddl: str) -> dict[str, str]:
    return get_column_types(StructType.fromDDL(ddl))


@cache
def _parse_accepted_types(ddl: str) -> dict[str, list[str]]:
    accepted_types = {}
    for field in StructType.fromDDL(ddl):
        accepted_types.setdefault(field.name, []).append(field.dataType.simpleString())
    return accepted_types


def find_schema_mismatches(actual: StructType, ddl: str) -> dict[str, str]:
    """Map each missing or mistyped column to an error message. Extra columns are allowed.

    A column that is declared more than once may have any of its declared types.
    """
    actual_types = get_column_types(actual)
    return {
        name: (
            f"is {actual_types[name]}, not {' or '.join(accepted_types)}"
            if name in actual_types
            else "is missing"
        )
        for name, accepted_types in _parse_accepted_types(ddl).items()
        if actual_types.get(name) not in accepted_types
    }


def validate_schema(actual: StructType, ddl: str, table_name: str) -> None:
    """Raise a ``SchemaError`` listing all missing or mistyped columns, if there are any."""
    if mismatches := find_schema_mismatches(actual, ddl):
        details = "; ".join(f"{name} {message}" for name, message in mismatches.items())
        raise SchemaError(f"{table_name}: {details}")
