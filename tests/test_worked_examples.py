"""Targeted tests for thresholds, options and secondary tables not covered by the all-jobs tests."""

from datetime import date, datetime, timedelta
from functools import partial

import pytest

from ledgerloom.plans import (
    accounting,
    balances,
    labels,
    network,
    nft,
    prices,
    registries,
    transfers,
)
from ledgerloom.plans.accounting.rewards import PAYOUTS, SECTOR_PAYOUTS
from ledgerloom.plans.accounting.treasuries import REVALUATIONS
from ledgerloom.plans.attestations.records import ATTESTATIONS, attestations
from ledgerloom.plans.balances.coins import upsert_coin_records
from ledgerloom.plans.labels.traders import LABEL_RECORDS
from ledgerloom.plans.network.gas import GAS_FEES
from ledgerloom.plans.network.rollups import BLOB_SUBMISSIONS
from ledgerloom.plans.nft.mints import EDITION_MINTS
from ledgerloom.plans.transfers.flows import EXCHANGE_FIRST_USE
from ledgerloom.run import Run
from tests.support.compare import collect_sorted_tuples
from tests.support.records import (
    UNITS_PER_COIN,
    MAX_DECIMAL_38,
    NOON,
    address,
    event,
    known_address_row,
    listing,
    pool,
    quote,
    balance_reading,
    swap,
    token_event,
    trace,
    transaction,
)

WALLET = address(1)
OTHER = address(2)
TOKEN = address(0xB0)


@pytest.fixture
def run_job(spark, sources, tmp_path):
    """Run a job on the given raw tables and return its result and a Run for reading its outputs."""

    def execute(job, **tables):
        source = sources(**tables)
        return job(spark, source, output_dir=tmp_path), Run(spark, source, tmp_path)

    return execute


def test_revaluation_postings_adjust_book_value_to_market_value(run_job):
    next_day = NOON + timedelta(days=1)
    ledger_df, run = run_job(
        accounting.treasury_ledger,
        known_addresses=[known_address_row(1, WALLET, "treasury")],
        chain_transactions=[transaction()],
        chain_traces=[
            trace(0, [], OTHER, WALLET, value_raw=3 * UNITS_PER_COIN),
            trace(1, [0], WALLET, OTHER, value_raw=UNITS_PER_COIN, block_time=next_day),
        ],
        minute_prices=[quote(10.0), quote(15.0, price_minute=next_day)],
    )
    assert collect_sorted_tuples(
        ledger_df, "account_code", "book_usd", "market_usd"
    ) == [
        (31000, 30, 30),
        (32000, 15, 30),
    ]
    assert collect_sorted_tuples(run.read(REVALUATIONS), "block_time", "value_usd") == [
        (next_day, 15)
    ]


def test_fee_schedule_is_configurable(spark, sources):
    source = sources(
        decoded_events=[event(1, "ProtocolFee", {"token": TOKEN, "amount": 8})],
        token_listings=[listing(1, TOKEN)],
        minute_prices=[quote(2.0, TOKEN)],
    )
    revenue_df = accounting.protocol_fee_revenue(
        spark, source, [(NOON.date(), 0.5), (date.min, 1)]
    )
    assert collect_sorted_tuples(revenue_df, "treasury_revenue_usd") == [(8,)]


def test_payouts_are_written_to_per_sector_tables(run_job):
    claim = {"user": WALLET, "token": TOKEN, "amount": UNITS_PER_COIN}
    events = [event(1, "AirdropClaimed", claim), event(2, "ReferralPaid", claim)]
    _, run = run_job(accounting.reward_payouts, decoded_events=events)
    row_counts = {
        sector: run.read(table).count() for sector, table in SECTOR_PAYOUTS.items()
    }
    assert row_counts == {"referral": 0, "airdrop": 1, "social": 0}
    assert collect_sorted_tuples(run.read(PAYOUTS.quarantine), "reason") == [
        ("missing or invalid referrer",)
    ]


def test_edition_ids_can_exceed_38_digits_and_excessive_quantities_are_quarantined(
    run_job,
):
    sale = {
        "buyer": WALLET,
        "priorTokenId": MAX_DECIMAL_38 - 1,
        "totalPrice": 6 * UNITS_PER_COIN,
    }
    events = [
        event(quantity, "EditionMinted", sale | {"quantity": quantity})
        for quantity in (0, 3, 10_001)
    ]
    mints_df, run = run_job(nft.nft_edition_mints, decoded_events=events)
    assert collect_sorted_tuples(mints_df, "mint_number", "token_id", "price") == [
        (mint_number, str(MAX_DECIMAL_38 - 1 + mint_number), 2)
        for mint_number in (1, 2, 3)
    ]
    assert collect_sorted_tuples(run.read(EDITION_MINTS.quarantine), "evt_index") == [
        (10_001,)
    ]


def test_fee_components_and_blob_indexes_are_stored(run_job):
    block = transaction(block_hash="0xb", miner=OTHER, base_fee_per_gas=10**13)
    txs = [
        transaction(
            gas_used=10**5, priority_fee_per_gas=2 * 10**13, blob_hashes=["a", None]
        ),
        transaction(tx_hash="0xa2", tx_index=1, blob_hashes=["b"]),
    ]
    tables = {
        "chain_blocks": [block],
        "chain_transactions": txs,
        "minute_prices": [quote(10.0)],
    }
    _, run = run_job(network.gas_fees, **tables)
    fee = run.stored(GAS_FEES).read().filter("tx_hash = '0xa1'").first()
    assert fee.components == {
        "base_fee": 1,
        "priority_fee": 2,
        "l1_fee": 0,
        "blob_fee": 0,
    }
    assert fee.components_usd == {
        name: 10 * amount for name, amount in fee.components.items()
    }
    run_job(network.blob_usage, **tables)
    submissions_df = run.read(BLOB_SUBMISSIONS)
    assert collect_sorted_tuples(submissions_df, "blob_indexes", "blob_count") == [
        ([0, 1], 2),
        ([2], 1),
    ]


def test_results_are_registered_as_sql_views(spark, run_job):
    # Synthetic inscription payloads.
    payloads = [b'data:,{"op":"mint","amt":"5"}', b'data:,{"op":"deploy","max":9}']
    txs = [
        transaction(tx_hash=f"0x{i}", call_data=payload)
        for i, payload in enumerate(payloads)
    ]
    run_job(network.inscriptions, chain_transactions=txs)
    run_job(prices.prices_forward_fill, minute_prices=[quote(3.0)])
    assert collect_sorted_tuples(spark.table("inscription_mints"), "amount") == [(5,)]
    assert collect_sorted_tuples(spark.table("inscription_deploys"), "max_supply") == [
        (9,)
    ]
    assert collect_sorted_tuples(spark.table("prices_forward_fill"), "price") == [(3,)]


def test_exchange_wallet_first_use_is_stored(run_job):
    traces = [
        trace(i, [], OTHER, WALLET, block_time=NOON - timedelta(days=i)) for i in (0, 1)
    ]
    registry = [
        known_address_row(1, WALLET, "exchange"),
        known_address_row(2, OTHER, "exchange"),
    ]
    _, run = run_job(
        transfers.exchange_flows, chain_traces=traces, known_addresses=registry
    )
    assert collect_sorted_tuples(
        run.read(EXCHANGE_FIRST_USE), "address", "day(first_used)"
    ) == [(WALLET, 9)]


def test_restatement_updates_only_affected_days_per_chain(run_job):
    late_load_time = datetime(2024, 2, 25)
    events = [
        token_event(
            day,
            TOKEN,
            WALLET,
            OTHER,
            blockchain=chain,
            block_time=NOON.replace(day=day),
        )
        for chain in ("alder", "birch")
        for day in (1, 2)
    ]
    events += [
        events[i] | {"evt_index": 9, "loaded_at": late_load_time} for i in (0, 3)
    ]
    restated_df, _ = run_job(transfers.late_row_restatement, token_events=events)
    assert collect_sorted_tuples(
        restated_df, "blockchain", "day(block_date)", "transfers", "revision"
    ) == [
        ("alder", 1, 2, 2),
        ("alder", 2, 1, 1),
        ("birch", 1, 1, 1),
        ("birch", 2, 2, 2),
    ]


def test_bot_label_requires_high_recent_tx_count_and_excludes_institutions(run_job):
    stale_time = datetime(2024, 1, 5)
    senders = {
        "bot": (1001, NOON),
        "keen": (1000, NOON),
        "retired": (1001, stale_time),
        "venue": (1001, NOON),
    }
    txs = [
        transaction(tx_hash=f"{sender}{i}", from_address=sender, block_time=block_time)
        for sender, (tx_count, block_time) in senders.items()
        for i in range(tx_count)
    ]
    registry = [known_address_row(1, "venue", "exchange", blockchain="cedar")]
    classes_df, _ = run_job(
        labels.trader_classes, chain_transactions=txs, known_addresses=registry
    )
    assert collect_sorted_tuples(classes_df) == [("bot", "Likely Bot", 1001)]


def test_behaviour_labels_are_also_stored_one_per_row(run_job):
    _, run = run_job(
        labels.trader_behaviour_labels,
        pool_creations=[pool(OTHER, TOKEN, address(0xB1))],
        chain_transactions=[transaction()],
        swap_events=[
            swap(1, OTHER),
            swap(2, OTHER, block_time=NOON + timedelta(days=7)),
        ],
    )
    assert collect_sorted_tuples(
        run.read(LABEL_RECORDS), "name", "category", "label_type"
    ) == [
        ("Number of DEXs traded on: 1", "dex", "usage"),
        ("Weekly Trader", "dex", "usage"),
    ]


def test_subset_balances_forward_fill_readings_and_drop_zero_balances(
    spark, sources, tmp_path
):
    def run_incremental(readings: list[dict], day: int) -> list[tuple]:
        balances_df = balances.subset_balances_incremental(
            spark,
            sources(balance_readings=readings),
            wallets=[WALLET, OTHER],
            backfill_days=0,
            output_dir=tmp_path,
            run_time=NOON.replace(day=day),
        )
        return collect_sorted_tuples(balances_df, "wallet_address", "day(block_date)")

    readings = [
        balance_reading(wallet, UNITS_PER_COIN)
        for wallet in (WALLET, OTHER, address(3))
    ]
    assert run_incremental(readings, 11) == [
        (WALLET, 10),
        (WALLET, 11),
        (OTHER, 10),
        (OTHER, 11),
    ]
    zero_reading = balance_reading(
        OTHER, 0, block_number=200, block_time=NOON.replace(day=11)
    )
    assert run_incremental([*readings, zero_reading], 12) == [
        (WALLET, 10),
        (WALLET, 11),
        (WALLET, 12),
        (OTHER, 10),
    ]


def test_coin_records_are_deduplicated_across_batches(spark, frame, sources, tmp_path):
    ddl = """blockchain string, tx_hash string, side string, record_index int,
        block_time timestamp_ntz, wallet_address string, value_raw decimal(38,0)"""
    outputs = [
        ("oak", "0x1", "output", index, NOON, WALLET, MAX_DECIMAL_38)
        for index in (0, 1)
    ]
    spent_input = (
        "oak",
        "0x2",
        "input",
        0,
        NOON + timedelta(days=1),
        WALLET,
        MAX_DECIMAL_38,
    )
    null_wallet_output = ("oak", "0x2", "output", 0, NOON, None, 5)
    run = Run(spark, sources(), tmp_path)
    upsert_coin_records(run, frame(ddl, outputs * 2))
    daily_df = upsert_coin_records(
        run, frame(ddl, [outputs[0], spent_input, null_wallet_output])
    )
    assert collect_sorted_tuples(
        daily_df, "day(block_date)", "received_raw", "spent_raw", "balance_raw"
    ) == [
        (10, None, 0, None),
        (11, 0, MAX_DECIMAL_38, MAX_DECIMAL_38),
    ]


def test_address_registry_loads_from_csv(spark, sources, tmp_path):
    path = tmp_path / "addresses.csv"
    path.write_text(
        "entry_id,blockchain,address,category,owner_name,label_name,data_marker,added_on\n"
        '1,alder, 0XAB ,exchange,"Old, Ltd.",,,2024-01-01\n'
        '2,alder,0xab,exchange,"New, Ltd.","",,2024-01-01\n'
    )
    registry_df = registries.address_registry(spark, sources(), csv_path=str(path))
    assert collect_sorted_tuples(
        registry_df, "address", "owner_name", "label_name"
    ) == [("0xab", "New, Ltd.", "")]


def test_operator_gas_counts_only_reports_and_reverted_txs_from_reporters(run_job):
    def make_oracle_tx(tx_hash: str, sender: str, **overrides) -> dict:
        return transaction(
            tx_hash=tx_hash, from_address=sender, to_address=address(0xC0), **overrides
        )

    costs_df, _ = run_job(
        accounting.operator_gas_daily,
        decoded_events=[event(0, "AnswerUpdated", {}, tx_hash="report")],
        minute_prices=[quote(2e4)],
        chain_transactions=[
            make_oracle_tx("report", "operator"),
            make_oracle_tx(
                "lost race",
                "operator",
                success=False,
                block_time=NOON + timedelta(days=1),
            ),
            make_oracle_tx("withdrawal", "operator"),
            make_oracle_tx("setting", "admin"),
            make_oracle_tx("failed setting", "admin", success=False),
        ],
    )
    columns = (
        "fulfilled_txs",
        "round(fulfilled_fee_usd, 6)",
        "reverted_txs",
        "reverted_fee_usd",
    )
    assert collect_sorted_tuples(costs_df, "operator_address", *columns) == [
        ("operator", 0, 0, 1, None),
        ("operator", 1, 1, 0, 0),
    ]


def test_json_with_trailing_text_is_treated_as_malformed_across_jobs(run_job):
    # Each suffix deliberately corrupts the JSON, except the first, which is empty.
    suffixes = list(enumerate(["", ',"z":1', "}] junk", "] junk", ",{}"]))
    mint_payload = 'data:,{"op":"mint","amt":"5"}'
    request_json = '{"data":{"revocable":true}}'
    txs = [
        transaction(tx_hash=f"0x{n}", call_data=(mint_payload + suffix).encode())
        for n, suffix in suffixes
    ]
    inscriptions_df, _ = run_job(network.inscriptions, chain_transactions=txs)
    assert collect_sorted_tuples(inscriptions_df, "operation", "amount") == [
        (None, None)
    ] * 4 + [("mint", 5)]

    base_params = dict.fromkeys(("uid", "schemaUid", "attester", "recipient"), "x")
    events = [
        event(n, "Attested", base_params | {"request": request_json + suffix})
        for n, suffix in suffixes
    ]
    events += [
        event(10 + n, "Revoked", '{"uid":"y"}' + suffix) for n, suffix in suffixes
    ]
    attestations_df, run = run_job(attestations, decoded_events=events)
    assert collect_sorted_tuples(attestations_df, "is_revocable") == [(None,)] * 4 + [
        (True,)
    ]
    assert collect_sorted_tuples(run.read(ATTESTATIONS.quarantine), "evt_index") == [
        (11,),
        (12,),
        (13,),
        (14,),
    ]


def test_undeclared_event_parameters_are_listed_with_their_types(run_job):
    params = r""" {"a":1, "a":"[2]", "A":[1,[2],{"k":1,"k":2}], "":null, "q\"":{"k":1,"k":2},
        "t":false, "\u006e":-1e400, "s":"\\\u00e9\""} """
    # Deliberately malformed JSON and values that are not JSON objects.
    invalid_params = [
        params + "x",
        params[:30],
        '{"a":"open}',
        "[{}]",
        "{},{}",
        "null",
        "",
        None,
    ]
    events = [
        event(n, "Unknown", payload)
        for n, payload in enumerate([params, *invalid_params])
    ]
    members_df, _ = run_job(registries.event_param_members, decoded_events=events * 2)
    assert collect_sorted_tuples(
        members_df, "member_name", "value_type", "text_value", "list_length"
    ) == [
        ("", "null", None, None),
        ("A", "array", None, 3),
        ("a", "string", "[2]", None),
        ("n", "number", None, None),
        ('q"', "object", None, None),
        ("s", "string", '\\é"', None),
        ("t", "boolean", None, None),
    ]


def test_nft_holdings_track_mints_batch_transfers_and_burns(run_job):
    def make_batch_transfer(
        day: int, sender: str, receiver: str, **amounts: int
    ) -> dict:
        batch = {
            "token_ids": list(amounts),
            "amounts_raw": list(map(str, amounts.values())),
        }
        batch |= {"token_standard": "erc1155", "event_name": "TransferBatch"}
        return token_event(
            day, TOKEN, sender, receiver, block_time=NOON.replace(day=day), **batch
        )

    events = [
        make_batch_transfer(1, address(0), WALLET, a=5, b=1),
        make_batch_transfer(2, WALLET, OTHER, a=2),
        make_batch_transfer(3, WALLET, address(0), b=1),
    ]
    holdings_df, _ = run_job(
        nft.nft_holdings, token_events=events * 2, chain_transactions=[transaction()]
    )
    columns = (
        "wallet_address",
        "token_id",
        "day(block_date)",
        "amount_held",
        "is_current_owner",
    )
    assert collect_sorted_tuples(holdings_df, *columns) == [
        (WALLET, "a", 1, 5, False),
        (WALLET, "a", 2, 3, True),
        (WALLET, "b", 1, 1, False),
        (WALLET, "b", 3, 0, False),
        (OTHER, "a", 2, 2, True),
    ]


def test_hourly_grid_forward_fills_balances_from_before_window(run_job):
    transfer_hour = datetime(2024, 3, 3, 11)
    grid_df, _ = run_job(
        partial(balances.wallet_balance_grid_hourly, hours=3),
        token_listings=[listing(1, TOKEN)],
        minute_prices=[quote(2.0, TOKEN, price_minute=transfer_hour)],
        token_events=[
            token_event(1, TOKEN, address(0), WALLET, amount_raw="9"),
            token_event(
                2,
                TOKEN,
                WALLET,
                OTHER,
                amount_raw="4",
                block_time=transfer_hour.replace(minute=59),
            ),
        ],
    )
    assert collect_sorted_tuples(
        grid_df, "wallet_address", "hour(block_hour)", "balance", "balance_usd"
    ) == [
        (WALLET, 10, 9, None),
        (WALLET, 11, 5, 10),
        (WALLET, 12, 5, None),
        (OTHER, 11, 4, 8),
        (OTHER, 12, 4, None),
    ]


def test_hourly_grid_spans_first_balance_change_through_run_hour(run_job):
    minted_at = datetime(2024, 2, 27, 5)
    sent_at = datetime(2024, 3, 1, 7)
    run_hour = datetime(2024, 3, 3, 12)
    grid_df, _ = run_job(
        balances.wallet_balance_grid_hourly,
        token_listings=[listing(1, TOKEN)],
        minute_prices=[
            quote(2.0, TOKEN, price_minute=hour) for hour in (minted_at, sent_at)
        ],
        token_events=[
            token_event(
                1, TOKEN, address(0), WALLET, amount_raw="9", block_time=minted_at
            ),
            token_event(2, TOKEN, WALLET, OTHER, amount_raw="4", block_time=sent_at),
        ],
    )
    hours = [
        minted_at + timedelta(hours=n)
        for n in range((run_hour - minted_at) // timedelta(hours=1) + 1)
    ]
    expected_balances = [(WALLET, hour, 9 if hour < sent_at else 5) for hour in hours]
    expected_balances += [(OTHER, hour, 4) for hour in hours if hour >= sent_at]
    assert collect_sorted_tuples(
        grid_df, "wallet_address", "block_hour", "balance", "balance_usd"
    ) == [
        (wallet, hour, balance, 2 * balance if hour in (minted_at, sent_at) else None)
        for wallet, hour, balance in expected_balances
    ]
