"""Tests for the lifecycle of intermediate tables and their session settings."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from ledgerloom.storage.scratch import (
    Workspace,
    materialize_stages,
    materialize,
    temporary_copies,
)
from tests.support.compare import collect_sorted_tuples

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_stored(rows: DataFrame) -> bool:
    return Path(rows.inputFiles()[0].removeprefix("file:")).exists()


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    sc = spark.sparkContext
    checkpoint_dir = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    assert checkpoint_dir.removeprefix("file:") in path


def test_temporary_copies_deletes_only_data_materialized_in_scope(spark):
    materialized_dfs = [materialize(spark.range(1))]
    with temporary_copies(spark):
        materialized_dfs.append(materialize(spark.range(1)))
    assert list(map(is_stored, materialized_dfs)) == [True, False]


def test_materialize_stages_keeps_only_input_and_final_result(spark):
    stage_dfs = []

    def double_ids(rows: DataFrame) -> DataFrame:
        stage_dfs.extend([rows, materialize(rows)])
        return stage_dfs[-1].selectExpr("2 * id AS id")

    result_df = materialize_stages(
        materialize(spark.range(3)), [double_ids, double_ids]
    )
    assert collect_sorted_tuples(result_df) == [(0,), (4,), (8,)]
    assert list(map(is_stored, stage_dfs)) == [True, False, False, False]


@pytest.mark.parametrize("first_to_end", [0, 1])
def test_overlapping_workspaces_restore_session_config(spark, settings, first_to_end):
    settings({SHUFFLE_CLEANUP: "false"})
    workspaces = [Workspace(spark).__enter__() for _ in range(2)]
    workspaces.pop(first_to_end).__exit__()
    assert spark.conf.get(SHUFFLE_CLEANUP) == "true"
    workspaces.pop().__exit__()
    assert spark.conf.get(SHUFFLE_CLEANUP) == "false"
