"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the output of the previous one. Intermediate results are materialized as
Parquet, so losing an executor only recomputes part of the current stage, never earlier stages.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.cli import add_query_arguments, write_result
from ledgerloom.llm.corpus import read_table
from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.line_dedup import remove_repeated_lines
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.quality import drop_low_quality
from ledgerloom.llm.simhash import drop_near_duplicates
from ledgerloom.storage.scratch import materialize_stages


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and update ``n_chars``. No rows are dropped."""
    deduped_df = remove_repeated_lines(docs, removed_column=None)
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Blank texts form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table. Blank texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into fixed-length sequences. Null text yields only an end token."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir`` and return the packed pieces."""
    stages = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return materialize_stages(read_table(spark, sf_dir, "documents"), stages)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    add_query_arguments(parser, run)
    write_result(parser.parse_args())
