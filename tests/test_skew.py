"""Tests that a hot key holding a third of the rows is spread across partitions."""

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.operators.lookups import lookup
from ledgerloom.operators.scans import running_count, with_running_aggregates

ROWS = 90_000


def get_max_hot_key_share(df: DataFrame) -> float:
    hot_key_rows = (
        df.selectExpr("*", "spark_partition_id() AS task").filter("key = 0").toArrow()
    )
    rows_per_partition = hot_key_rows["task"].value_counts().field("counts").to_pylist()
    assert sum(rows_per_partition) == ROWS // 3
    return max(rows_per_partition) / sum(rows_per_partition)


def make_skewed_df(spark) -> DataFrame:
    return spark.range(0, ROWS, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id AS block_number"
    )


def test_lookup_against_large_aggregated_table_splits_hot_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    skewed_df = make_skewed_df(spark)
    lookup_df = skewed_df.groupBy("key").agg(*aliased_columns(copies="count(*)"))
    assert get_max_hot_key_share(skewed_df.join(lookup_df, "key", "left")) == 1
    assert (
        get_max_hot_key_share(lookup(skewed_df, lookup_df, ["key"], copies="copies"))
        < 0.3
    )


def test_running_aggregates_spread_hot_key_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = with_running_aggregates(
        make_skewed_df(spark), ["key"], ["block_number"], number=running_count()
    )
    assert get_max_hot_key_share(numbered_df) < 0.3
