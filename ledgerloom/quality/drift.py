"""Evaluate how each schema drift policy handles a batch with a changed schema."""

import logging
from dataclasses import replace
from functools import reduce
from typing import get_args

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import column_map, literal
from ledgerloom.operators.reshape import unfold
from ledgerloom.run import Run
from ledgerloom.storage.stored import SchemaDriftError
from ledgerloom.storage.table import DriftPolicy, Table

DRIFT_POLICY_RESULTS = Table(
    "schema_drift_append",
    """drift_mode string, column_name string, accepted boolean, row_count bigint,
    non_null_count bigint""",
    key=("drift_mode", "column_name"),
)

log = logging.getLogger(__name__)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with the total row count and the column's non-null count."""
    counts_df = df.selectExpr(
        "count(*) AS row_count", *(f"count({c}) AS _{c}" for c in df.columns)
    )
    profiles = (
        {"column_name": literal(c), "non_null_count": f"_{c}"} for c in df.columns
    )
    return unfold(counts_df, *profiles).select(
        "column_name", "row_count", "non_null_count"
    )


def evaluate_drift_policies(
    run: Run, table: Table, initial_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Seed one copy of ``table`` per policy, try to append ``batch_df``, and profile the result."""

    def evaluate_policy(policy: DriftPolicy) -> DataFrame:
        table_copy = replace(table, name=f"{table.name}_{policy}", on_drift=policy)
        run.stored(table_copy).replace(initial_df)
        drifted_table = run.stored(replace(table_copy, schema=batch_df.schema.toDDL()))
        try:
            drifted_table.append(batch_df)
        except SchemaDriftError as error:
            log.info("refused: %s", error)
            accepted = False
        else:
            drifted_table.compact()
            accepted = True
        result_columns = column_map(
            drift_mode=literal(policy), accepted=literal(accepted)
        )
        return profile_columns(drifted_table.read()).withColumns(result_columns)

    return run.report(
        DRIFT_POLICY_RESULTS,
        reduce(DataFrame.union, map(evaluate_policy, get_args(DriftPolicy))),
    )
