"""Parse the JSON parameters of decoded protocol events into typed columns."""

import re
from collections import defaultdict

from pyspark.sql import DataFrame

from ledgerloom.chains import EVENT_HEADER, EVENT_KEY
from ledgerloom.functions.amounts import parse_raw_amount
from ledgerloom.functions.expressions import is_in
from ledgerloom.functions.json_text import parse_json_object, extract_json_value
from ledgerloom.operators.reshape import computed_once

_POSITION_FIELDS = (
    "account indexToken collateralToken isLong size:raw collateral:raw fee:raw"
)

# The required fields of each event. A field is a JSON string unless it has a type suffix: ':raw' is
# a string containing a valid raw amount, and ':list' is an array.
EVENT_FIELDS = {
    "OrderFulfilled": "offerer recipient offer:list consideration:list",
    "Listed": "tokenId onlyTo price:raw",
    "Delisted": "tokenId",
    "EditionMinted": "buyer priorTokenId:raw quantity:raw totalPrice:raw",
    "LoanTaken": "lienId lender borrower collection amount:raw",
    "LoanRefinanced": "lienId lender amount:raw",
    "LoanRepaid": "lienId",
    "LoanSeized": "lienId",
    "Supply": "reserve user amount:raw",
    "Withdraw": "reserve user amount:raw",
    "Borrow": "reserve user amount:raw rateMode",
    "Repay": "reserve user amount:raw repayer",
    "LiquidationCall": "reserve user amount:raw liquidator",
    "FlashLoan": "reserve user amount:raw premium:raw",
    "StakeDeposit": "pubkey credentials amountGwei:raw",
    "TrancheDeposit": "tokenId tranche amount:raw",
    "TrancheExtended": "tokenId tranche newTranche amount:raw",
    "LockDeposit": "user amount:raw unlockTime:raw",
    "LockWithdraw": "user amount:raw",
    "VaultDeposit": "amount:raw",
    "VaultWithdraw": "amount:raw",
    "Reinvest": "totalDeposits:raw totalSupply:raw",
    "FeeChanged": "feePpm:raw",
    "LiquidityChanged": "amount0:raw amount1:raw",
    "RangeChanged": "owner tickLower:raw tickUpper:raw liquidity:raw",
    "ProtocolFee": "token amount:raw",
    "AuctionTrade": "orderUid owner sellToken buyToken sellAmount:raw buyAmount:raw",
    "Interaction": "selector",
    "Settlement": "solver orders:list",
    "RouterSwap": "tokenIn tokenOut",
    "OfferMade": "offerId maker sellToken sellAmount:raw buyAmount:raw",
    "OfferTaken": "offerId sellAmount:raw buyAmount:raw",
    "OfferCancelled": "offerId",
    "IncreasePosition": _POSITION_FIELDS,
    "DecreasePosition": _POSITION_FIELDS,
    "LiquidatePosition": _POSITION_FIELDS,
    "IndexState": "series amount:raw",
    "TransferSent": "transferId user token amount:raw",
    "TransferBonded": "transferId user token amount:raw",
    "MessageSent": "toChain fee:raw",
    "EscrowCreated": "hashlock side amount:raw",
    "AnswerUpdated": "feed answer:raw decimals:raw",
    "OraclePaid": "admin token amount:raw",
    "ProposalCreated": "proposalId endTime:raw",
    "VoteCast": "proposalId voter support weight:raw",
    "ProposalCanceled": "proposalId",
    "SchemaRegistered": "uid schema",
    "Attested": "uid schemaUid attester recipient request",
    "Revoked": "uid",
    "AirdropClaimed": "user token amount:raw",
    "ShareTraded": "user token amount:raw",
    "ReferralPaid": "user token amount:raw referrer",
    "AddressChanged": "node name address",
    "UserOperation": "opHash sender paymaster success gasCost:raw",
    "WalletCreated": "wallet",
    "CoverAllocated": "coverId owner pool token sumAssured:raw allocation:raw",
}

# Fields whose column name isn't simply the field name in snake case.
_COLUMN_NAME_OVERRIDES = {
    "amount": "amount_raw",
    "token": "token_address",
    "user": "user_address",
}

_HEADER = (*EVENT_HEADER, "contract_address", "project", "event_name")


def _to_column_name(field: str) -> str:
    return _COLUMN_NAME_OVERRIDES.get(field) or re.sub(
        "[A-Z]", lambda match: "_" + match[0].lower(), field
    )


def _build_field_expr(field: str, field_type: str) -> str:
    field_ref = f"_params.`{field}`"
    if field_type == "list":
        return field_ref
    return (
        parse_raw_amount(extract_json_value(field_ref))
        if field_type == "raw"
        else extract_json_value(field_ref)
    )


def decode(events: DataFrame, *event_names: str) -> DataFrame:
    """Parse the named events into one column per field, without deduplicating.

    List items are kept as JSON strings. A field is null for events that don't declare it. The
    ``problem`` column holds the validation error of a malformed event, and is null otherwise.
    """
    events_by_field: dict[tuple[str, str], list[str]] = defaultdict(list)
    for event_name in event_names:
        for field_spec in EVENT_FIELDS[event_name].split():
            field, _, field_type = field_spec.partition(":")
            events_by_field[field, field_type].append(event_name)

    json_types, column_exprs, error_cases = {}, {}, []
    for (field, field_type), declaring_events in events_by_field.items():
        column = _to_column_name(field)
        is_declared = is_in("event_name", declaring_events)
        json_types[field] = "array<string>" if field_type == "list" else "variant"
        column_exprs[column] = (
            f"IF({is_declared}, {_build_field_expr(field, field_type)}, NULL)"
        )
        error_cases.append(
            f"WHEN {is_declared} AND {column} IS NULL THEN 'missing or invalid {field}'"
        )

    error_expr = f"CASE WHEN _params IS NULL THEN 'not a JSON object' {' '.join(error_cases)} END"
    return (
        events.filter(is_in("event_name", event_names))
        .transform(computed_once, _params=parse_json_object("params", json_types))
        .transform(computed_once, **column_exprs)
        .selectExpr(*_HEADER, *column_exprs, "params", f"{error_expr} AS problem")
    )


def parse_valid_events(events: DataFrame, *event_names: str) -> DataFrame:
    """Parse the named events into one column per field, dropping malformed and duplicate rows."""
    return (
        decode(events, *event_names)
        .filter("problem IS NULL")
        .drop("params", "problem")
        .distinct()
    )


def get_malformed_events(
    events: DataFrame, *event_names: str, or_else: str = "NULL"
) -> DataFrame:
    """Return the distinct events that ``parse_valid_events`` rejects, as quarantine rows.

    ``or_else`` is a SQL expression that can supply a reason to quarantine an otherwise valid event.
    """
    reason_expr = f"coalesce(problem, {or_else}) AS reason"
    return (
        decode(events, *event_names)
        .selectExpr(*EVENT_KEY, "block_time", reason_expr, "params AS payload")
        .filter("reason IS NOT NULL")
        .distinct()
    )
