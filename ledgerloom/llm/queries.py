"""Queries that run each operator on a directory of corpus tables and return auditable results."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.chat import expand_conversations
from ledgerloom.llm.corpus import read_table
from ledgerloom.llm.decontamination import flag_contamination
from ledgerloom.llm.language_model import katz_model
from ledgerloom.llm.line_dedup import remove_repeated_lines
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.personal_data import find_personal_data
from ledgerloom.llm.quality import evaluate_quality
from ledgerloom.llm.sharding import shuffle_into_shards
from ledgerloom.llm.simhash import find_near_duplicate_groups
from ledgerloom.llm.toxicity import fit_toxicity, score_toxicity

NUM_SHARDS = 24
TOXICITY_THRESHOLD = 0.3


def in_fold(fold: int, num_folds: int) -> str:
    """Return a SQL predicate for membership in ``fold``. Null ids belong to no fold."""
    return f"(crc32(string(doc_id)) % {num_folds} <=> {fold})"


def benchmark_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and identify the match."""
    return flag_contamination(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )


def shard_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's size, checksum and position in 24 shuffled, row-balanced shards."""
    return shuffle_into_shards(
        read_table(spark, source_dir, "documents"), NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, holding out 25% of labels."""
    documents = read_table(spark, source_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_toxicity(
        documents, read_table(spark, source_dir, "labels").filter(f"NOT {held_out}")
    )
    return score_toxicity(documents, model).selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
        "offending",
    )


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(
        read_table(spark, source_dir, "documents")
    ).selectExpr(
        "document.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "first.doc_id AS component_id",
    )


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``is_certain``."""

    def serialize_spans(spans: str) -> str:
        span_expr = "concat_ws(':', it.kind, it.start, it.end)"
        return f"concat_ws(',', transform({spans}, it -> {span_expr}))"

    return (
        find_personal_data(read_table(spark, source_dir, "documents"))
        .selectExpr("*", "filter(spans, it -> it.is_certain) AS certain")
        .selectExpr(
            "doc_id",
            *(
                f"bigint(size(filter(certain, it -> it.kind = '{kind}'))) AS n_{kind}"
                for kind in ("email", "ip", "card", "phone")
            ),
            f"sha2({serialize_spans('certain')}, 256) AS base_sha256",
            f"{serialize_spans('spans')} AS spans",
        )
    )


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and report the lines removed per document."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(documents).selectExpr(
        "*", "bigint(size(removed_lines)) n_removed"
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 90% of the corpus."""
    held_out = in_fold(0, 10)
    with katz_model(
        read_table(spark, source_dir, "documents"), f"NOT {held_out}"
    ) as model:
        return model.score_corpus().selectExpr(
            "doc_id",
            f"{held_out} AS held_out",
            "n_tokens",
            "n_known",
            f"{model.estimates.train_tokens}L AS train_tokens",
            "unigram_score AS base_score",
            "score",
        )


def chat_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one training example per assistant turn, with the span of its loss mask."""
    return expand_conversations(read_table(spark, source_dir, "conversations"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's main counts and quality check results.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return evaluate_quality(documents).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed",
        "kept",
        "broken_rules",
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document chunk's checksum and position in the packed 2048-token sequences."""
    return pack_documents(read_table(spark, source_dir, "documents")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
