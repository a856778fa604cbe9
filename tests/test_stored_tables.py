"""Tests for atomic writes to stored tables."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from ledgerloom.sources.schemas import SchemaError
from ledgerloom.storage.files import HadoopFileSystem
from ledgerloom.storage.stored import SchemaDriftError, StoredTable
from ledgerloom.storage.table import Table
from ledgerloom.storage.validation import (
    ValidationError,
    no_rows_where,
    row_count_matches_keys,
    unique_key,
)
from ledgerloom.storage.versions import find_unreferenced_folders
from tests.support.compare import collect_sorted_tuples

TABLE = Table(
    "things",
    "id int, project string, block_time timestamp_ntz, value int",
    key=("id",),
    partition_by=("block_month", "project"),
)
JANUARY = datetime(2024, 1, 5)
FEBRUARY = datetime(2024, 2, 5)
ROWS = [
    (None, "a", FEBRUARY, 0),
    (1, "a", JANUARY, 10),
    (2, "a", FEBRUARY, 20),
    (3, "b", FEBRUARY, 30),
]


@pytest.fixture
def batch(frame):
    return lambda *rows: frame(TABLE.schema, list(rows))


@pytest.fixture
def declared(spark, tmp_path):
    """Return a factory that opens the same table path with overrides to the table definition."""
    return lambda **overrides: StoredTable(
        spark, str(tmp_path), replace(TABLE, **overrides)
    )


@pytest.fixture
def stored(declared, batch):
    declared().replace(batch(*ROWS))
    return declared()


def values(table: StoredTable) -> dict:
    return dict(collect_sorted_tuples(table.read(), "id", "value"))


def files(table: StoredTable, path_contains: str = "") -> set[str]:
    return {path for path in table.read().inputFiles() if path_contains in path}


def test_empty_table_has_declared_schema(declared, batch):
    table = declared()
    assert table.read().dtypes == batch().dtypes
    table.replace(batch())
    assert (
        table.version()
        and table.read().dtypes == batch().dtypes
        and table.read().isEmpty()
    )


def test_merge_matches_null_keys_and_rewrites_only_affected_partitions(stored, batch):
    unaffected_files = files(stored, "2024-01-01") | files(stored, "project=b")
    for _ in range(2):
        stored.merge(batch((None, "a", FEBRUARY, 1), (4, "a", FEBRUARY, 40)))
        assert collect_sorted_tuples(stored.read(), "id", "value") == [
            (None, 1),
            (1, 10),
            (2, 20),
            (3, 30),
            (4, 40),
        ]
    assert unaffected_files < files(stored)


def test_merge_can_delete_rows_not_matched_by_source(stored, batch):
    stored.merge(batch((2, "a", FEBRUARY, 21)), retire="id >= 2")
    assert values(stored) == {None: 0, 1: 10, 2: 21}


def test_merge_can_move_key_to_another_partition(stored, declared, batch):
    declared(keys_move=True).merge(batch((1, "b", FEBRUARY, 11)))
    assert collect_sorted_tuples(stored.read().filter("id = 1")) == [
        (1, "b", FEBRUARY, 11)
    ]


def test_insert_new_skips_existing_keys(stored, batch):
    stored.insert_new(
        batch((None, "a", FEBRUARY, 1), (2, "a", FEBRUARY, 21), (4, "c", JANUARY, 40))
    )
    assert values(stored) == {None: 0, 1: 10, 2: 20, 3: 30, 4: 40}


def test_replace_partitions_overwrites_only_partitions_in_batch(stored, batch):
    stored.replace_partitions(batch((5, "a", JANUARY, 50), (6, "b", FEBRUARY, 60)))
    assert values(stored) == {None: 0, 2: 20, 5: 50, 6: 60}


def test_arbitrary_string_partition_values_round_trip(declared, batch):
    projects = ["", "007", "a/b=c", "50% off", " *?[x]{y}", "Öl:+", "2024-01-01", "}"]
    table = declared()
    for value in (1, 2):
        rows = [(i, project, JANUARY, value) for i, project in enumerate(projects)]
        table.merge(batch(*rows))
        assert collect_sorted_tuples(table.read()) == rows


def test_failed_write_leaves_table_unchanged(stored, batch):
    failing_df = batch(*ROWS).selectExpr(
        "* EXCEPT (value)", "IF(id = 3, raise_error('stop'), 0) AS value"
    )
    for write in (
        stored.replace,
        stored.merge,
        stored.append,
        stored.replace_partitions,
    ):
        with pytest.raises(PySparkException):
            write(failing_df)
        assert collect_sorted_tuples(stored.read()) == ROWS


def test_write_that_fails_validation_is_not_published(spark, stored, batch):
    duplicates_df = batch(ROWS[1], ROWS[1])
    for df, check in [
        (duplicates_df, unique_key(TABLE)),
        (batch(ROWS[0]), unique_key(TABLE)),
        (duplicates_df, row_count_matches_keys(TABLE, batch(ROWS[1]))),
        (duplicates_df, no_rows_where(TABLE, "value > 5")),
    ]:
        with pytest.raises(ValidationError):
            stored.replace(df, checks=[check])
    assert collect_sorted_tuples(stored.read()) == ROWS
    assert (
        len(
            find_unreferenced_folders(HadoopFileSystem(spark, stored.path), stored.path)
        )
        == 4
    )


def test_unique_key_check_does_not_shuffle_key_columns_when_valid(
    frame, monkeypatch, capsys
):
    table = Table(
        "moves", "tx_hash string, event int, trace int", ("tx_hash", "event", "trace")
    )
    check = unique_key(table, nullable=("event", "trace"))
    df = frame(table.schema, [("a", 1, None), ("a", None, 1), ("b", 1, None)])
    with pytest.raises(ValidationError, match="'tx_hash': 'b'"):
        check(df.union(df.filter("tx_hash = 'b'")))

    def with_explain(action):
        return lambda result_df: result_df.explain() or action(result_df)

    for name in ("first", "isEmpty"):
        monkeypatch.setattr(type(df), name, with_explain(getattr(type(df), name)))
    check(df)
    (shuffle,) = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert "tx_hash" not in shuffle


def test_replace_preserves_reader_snapshot_and_existing_files(stored, batch):
    snapshot_df = stored.read()
    paths_before = set(Path(stored.path).rglob("*"))
    stored.replace(batch((9, "z", JANUARY, 90)))
    assert collect_sorted_tuples(snapshot_df) == ROWS
    assert paths_before < set(Path(stored.path).rglob("*"))


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    path = f"{tmp_path}/version.json"
    fs.publish_text(path, "first")
    with pytest.raises(FileExistsError):
        fs.publish_text(path, "second")
    assert fs.read_text(path) == "first"


def test_compaction_merges_small_files_and_preserves_rows(stored, batch):
    stored.append(batch((4, "b", FEBRUARY, 40)))
    rows = collect_sorted_tuples(stored.read())
    january_files = files(stored, "2024-01-01")
    stored.compact()
    assert len(files(stored, "project=b")) == 1
    assert (collect_sorted_tuples(stored.read()), files(stored, "2024-01-01")) == (
        rows,
        january_files,
    )


def test_repeated_appends_trigger_auto_compaction(stored, batch, monkeypatch):
    monkeypatch.setattr("ledgerloom.storage.stored.MAX_APPENDS", 2)
    for row_id in (4, 5):
        stored.insert_new(batch((row_id, "b", FEBRUARY, 0)))
    assert len(files(stored, "project=b")) == 1 and set(values(stored)) == {
        None,
        1,
        2,
        3,
        4,
        5,
    }


def test_merge_on_read_table_upserts_by_appending(stored, declared, batch):
    table = declared(newest_by="value")
    files_before = files(stored)
    table.merge(batch((2, "a", FEBRUARY, 21), (3, "b", FEBRUARY, 29)))
    assert files_before < files(table) and values(table) == {
        None: 0,
        1: 10,
        2: 21,
        3: 30,
    }
    table.compact()
    assert collect_sorted_tuples(stored.read()) == collect_sorted_tuples(table.read())


@pytest.mark.parametrize("shuffle_tasks", ["8", "200"])
def test_high_parallelism_does_not_create_small_files(
    declared, batch, settings, shuffle_tasks
):
    settings({"spark.sql.shuffle.partitions": shuffle_tasks})
    table = declared()
    table.replace(batch(*((i, "a", JANUARY, i) for i in range(100))).repartition(40))
    assert len(files(table)) == 1 and table.read().count() == 100


def test_read_since_prunes_older_partitions(stored):
    for path in files(stored, "2024-01-01"):
        Path(path.removeprefix("file:")).write_text("Made unreadable for this test.")
    assert collect_sorted_tuples(stored.read(since=FEBRUARY), "id") == [
        (None,),
        (2,),
        (3,),
    ]


class TestDrift:
    CHANGED = "id int, project string, block_time timestamp_ntz, note string"

    @pytest.fixture
    def offer(self, stored, declared, frame):
        drifted_df = frame(self.CHANGED, [(7, "a", JANUARY, "new")])
        return lambda policy: declared(schema=self.CHANGED, on_drift=policy).append(
            drifted_df
        )

    def test_fail_policy_reports_added_and_missing_columns(self, stored, offer):
        with pytest.raises(
            SchemaDriftError, match=r"adds \['note'\] and lacks \['value'\]"
        ):
            offer("fail")
        assert collect_sorted_tuples(stored.read()) == ROWS

    def test_ignore_policy_keeps_existing_schema(self, stored, offer):
        offer("ignore")
        assert collect_sorted_tuples(stored.read()) == [*ROWS, (7, "a", JANUARY, None)]

    def test_sync_policy_does_not_restore_dropped_column_values(
        self, stored, offer, declared, batch
    ):
        offer("sync_all_columns")
        assert collect_sorted_tuples(stored.read().filter("id > 2"), "id", "note") == [
            (3, None),
            (7, "new"),
        ]
        declared(on_drift="sync_all_columns").append(batch())
        assert set(values(stored).values()) == {None}

    def test_column_type_change_is_always_rejected(self, stored, declared, frame):
        schema = TABLE.schema.replace("value int", "value string")
        with pytest.raises(SchemaError, match="changed type"):
            declared(schema=schema, on_drift="ignore").append(frame(schema, []))
        with pytest.raises(SchemaError, match="value is string, not int"):
            stored.replace(frame(schema, []))
