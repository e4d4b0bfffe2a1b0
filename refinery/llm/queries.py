"""Queries that run each operator with production parameters on the tables in a data directory."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
)

from refinery.llm.decontamination import find_contamination
from refinery.llm.documents import total_span_length
from refinery.llm.html_extraction import (
    extract_main_text,
    fit_block_tree,
    extract_labelled_blocks,
    load_sample_pages,
)
from refinery.llm.line_dedup import dedup_lines
from refinery.llm.near_dedup import near_duplicate_groups
from refinery.llm.packing import pack_documents
from refinery.llm.quality_classifier import QualityModel, classify, fit_quality_model
from refinery.llm.quality_rules import classify_by_rules
from refinery.llm.substring_dedup import remove_repeated_strings
from refinery.llm.surrogates import replace_personal_data
from refinery.sources.datasets import dataset_path
from refinery.sources.location import Location

log = logging.getLogger(__name__)

VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SURROGATE_SECRET_CONF = "spark.refinery.surrogateSecret"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BYTES = 4 << 20
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if it has a few mid-sized files that Spark may not split.

    Also lowers the Arrow batch size unless the session has set it, because default-sized batches
    of full texts use hundreds of megabytes of off-heap memory.
    """
    spark.conf.set(
        _ARROW_BATCH_BYTES_CONF, spark.conf.get(_ARROW_BATCH_BYTES_CONF, "4m")
    )
    path = dataset_path(data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    size = Location(spark, path).size()
    too_few_tasks = (
        _SMALL_BYTES < size < _ROW_GROUP_BYTES * cores and len(df.inputFiles()) < cores
    )
    return df.repartition(cores) if too_few_tasks else df


def quality_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it is kept, and the rejecting rule, if any."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    result_cols = ("base_failed", "kept", "rejected_by")
    return classify_by_rules(docs, labels).select("doc_id", *count_cols, *result_cols)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group. The lowest id in each group is kept."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good. `held_out` flags the 20% test split."""
    docs = read_table(spark, data_dir, "documents")
    scored = classify(docs, train_quality_model(docs, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of a prior line in the same or an earlier document."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page, removing boilerplate."""
    tree = fit_block_tree(extract_labelled_blocks(load_sample_pages(spark)))
    pages = extract_main_text(read_table(spark, data_dir, "pages"), tree)
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and the number of matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate bytes removed from each document and a digest of the rest."""
    return remove_repeated_strings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        total_span_length(col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, keyed by the secret in the session config."""
    secret = spark.conf.get(SURROGATE_SECRET_CONF, "")
    if not secret:
        log.warning(
            "%s is not set, so anyone can test a guess at a surrogate",
            SURROGATE_SECRET_CONF,
        )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, secret.encode())


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit a quality model on the labels in `data_dir`, excluding the held-out 20%."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~_is_held_out()))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents and return one row per chunk, with a checksum instead of its token ids.

    The vocabulary is read from `tokenizer_dir` (default: the TOKENIZER_DIR environment variable).
    """
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    return pack_documents(docs, vocab_path, EOS_TOKEN_ID, wordwise=True).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
