"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage.
`sf_dir` is the data directory, which also contains the quality labels and the benchmark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from refinery.llm.decontamination import find_contamination
from refinery.llm.documents import exclude_ids
from refinery.llm.line_dedup import dedup_lines
from refinery.llm.near_dedup import near_duplicate_groups
from refinery.llm.quality_classifier import classify
from refinery.llm.queries import build_packing_manifest, train_quality_model, read_table
from refinery.sources.scratch import stage_with_cleanup

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier. Null text is scored as an empty string."""
    scored_df = classify(docs.select(COLUMNS), train_quality_model(docs, sf_dir))
    return scored_df.filter(col("predicted") == 1).select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and drop documents that become blank as a result.

    Null and empty texts pass through unchanged. After this stage, doc_id is unique.
    """
    deduped_df = dedup_lines(docs.select(COLUMNS))
    filtered_df = deduped_df.filter(
        (col("n_lines_removed") == 0) | col("text").rlike(r"\S")
    )
    return filtered_df.withColumn("n_chars", length("text").cast("long")).select(
        COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id in each near-duplicate group. Texts with no words are always kept."""
    return exclude_ids(
        docs.select(COLUMNS), near_duplicate_groups(docs).filter(~col("kept"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Rows with null text are kept."""
    report_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_ids(docs.select(COLUMNS), report_df.filter("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into training sequences. Null text yields only the EOS token."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_with_cleanup(spark, lambda: stage_fn(spark, docs, sf_dir)).rows
    return docs
