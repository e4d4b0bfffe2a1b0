"""Shared helpers for document tables, which have an integer `doc_id` and a `text` column."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    lit,
    max_by,
    sort_array,
    struct,
    transform,
    when,
)

from refinery.operators.bloom import bloom_lookup
from refinery.operators.lookup import split_by_keys
from refinery.sources.scratch import MaterializedFrame, stage


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Make `doc_id` a unique key, as required by operators that compare documents.

    Rows with a null id are dropped. Among rows that share an id, the one whose text sorts last is
    kept. Only the ids and the rows with duplicate ids are shuffled.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    counts = docs.groupBy("doc_id").count()
    duplicate_ids = stage(counts.filter(col("count") > 1).select("doc_id"))
    if duplicate_ids.rows.isEmpty():
        return docs
    packed_docs = docs.select("doc_id", "text", struct("*").alias("doc"))
    duplicate_docs, unique_docs = split_by_keys(packed_docs, duplicate_ids, "doc_id")
    deduplicated = duplicate_docs.groupBy("doc_id").agg(
        max_by("doc", struct("text")).alias("doc")
    )
    return unique_docs.select("doc.*").union(deduplicated.select("doc.*"))


def exclude_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is not in `excluded_ids`, which must hold distinct ids."""
    flags = stage(
        excluded_ids.select(col("doc_id").alias("key"), lit(True).alias("unwanted"))
    )
    return (
        join_annotations(docs, flags, col("doc_id"))
        .filter(col("unwanted").isNull())
        .select("doc.*")
    )


def join_annotations(
    docs: DataFrame, annotations: MaterializedFrame, join_key: Column
) -> DataFrame:
    """Pack each row into a `doc` struct and left join the annotation whose `key` equals `join_key`.

    The struct prevents name collisions between document and annotation columns.
    """
    packed_docs = docs.select(struct("*").alias("doc"), join_key.alias("key"))
    return bloom_lookup(packed_docs, annotations, "key")


def unpack_doc(df: DataFrame, **columns: Column) -> DataFrame:
    """Expand the `doc` struct into top-level columns, adding or replacing the given `columns`."""
    doc = col("doc")
    for name, value in columns.items():
        doc = doc.withField(name, value)
    return df.select(doc.alias("doc")).select("doc.*")


def with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the rows with a quality of 0 or 1 in `labels` (doc_id, quality), and add it as `label`.

    Conflicting labels resolve to the minimum.
    """
    doc_labels = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.min("quality").cast("int").alias("label"))
    return bloom_lookup(df, doc_labels, "doc_id").filter(col("label").isNotNull())


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent half-open spans (doc_id, start, end), sorted per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    running_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    return (
        spans.select("doc_id", "start", "end", new_span_start.alias("opens"))
        .select("doc_id", F.max("opens").over(running_window).alias("start"), "end")
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of an array of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`.

    An expression referenced directly inside a lambda would be re-evaluated for every element.
    """
    return transform(array(value), lambda bound: func(bound))[0]
