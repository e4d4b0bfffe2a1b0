"""Cluster near-duplicate documents using bottom-k sketches (Broder, 1997).

All shingles are hashed with one function, and a document's sketch is its k smallest hashes. An
inverted index on those hashes yields candidate pairs, the sketch of each pair's union estimates its
Jaccard similarity, and pairs that pass are verified against their full shingle sets.

Posting lists are never truncated. Documents that co-occur mainly in long lists, such as thousands
of near-duplicates of one page, get candidates from `crowds`, which avoids an all-pairs comparison.
"""

import math
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from refinery.llm import arrays, crowds
from refinery.llm.documents import bind_once, deduplicate_by_id
from refinery.operators.bloom import bloom_semi_join
from refinery.operators.components import connected_components
from refinery.operators.lookup import lookup, matching, shuffle_lookup
from refinery.sources.scratch import MaterializedFrame, stage, stage_with_cleanup


class NearDedupConfig(NamedTuple):
    """Similarity threshold and candidate search settings for near-duplicate detection.

    shingle_words, percent: words per shingle, and minimum Jaccard similarity of the shingle sets.
    sketch_size, listed: hashes per sketch, and how many of them go into the inverted index.
    short_list: maximum length of a posting list whose members are paired directly.
    miss_chance: maximum false negative probability per sketch test for a pair at the threshold.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 64
    listed: int = 32
    short_list: int = 16
    miss_chance: float = 1e-9

    def least_shared(self, sample_size: int, size: Column) -> Column:
        """Return how many of its union's `sample_size` smallest hashes a matching pair must share.

        `size` is a lower bound on the union size. A union smaller than `sample_size` is fully known.
        """
        p = self.percent / 100
        pmf = (
            math.comb(sample_size, n) * p**n * (1 - p) ** (sample_size - n)
            for n in range(sample_size + 1)
        )
        min_overlap = sum(cdf <= self.miss_chance for cdf in accumulate(pmf))
        return least(lit(max(min_overlap, 1)), ceil(size * self.percent / 100))


def near_duplicate_groups(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each document's doc_id, n_shingles, component_id (its cluster's minimum id) and kept.

    Words are split on ASCII whitespace, with A to Z lowercased. Text shorter than a shingle counts
    as one shingle. Null and blank texts have no shingles and never match. Null and duplicate ids
    are handled by `deduplicate_by_id`, and other columns are ignored. Empty input returns an empty
    DataFrame.
    """

    def build_groups() -> DataFrame:
        texts = deduplicate_by_id(docs.select("doc_id", "text"))
        texts = texts.select(col("doc_id").cast("long").alias("node"), "text")
        sketches = stage(_compute_sketches(texts, rule, rule.sketch_size)).rows
        # Collapse documents with identical shingle sets into one node, keyed by their minimum id.
        distinct_sets = stage(
            sketches.filter(col("size") > 0)
            .groupBy("digest", "size")
            .agg(
                F.min("node").alias("node"),
                first("sketch").alias("sketch"),
                count("*").alias("copies"),
            )
        ).rows
        components = _linked_components(distinct_sets, texts, rule)
        components_by_digest = (
            lookup(distinct_sets.drop("sketch"), components, "node")
            .filter(col("component").isNotNull() | (col("copies") > 1))
            .select("digest", coalesce("component", "node").alias("component"))
        )
        component = coalesce("component", "node")
        return lookup(sketches.drop("sketch"), components_by_digest, "digest").select(
            col("node").alias("doc_id"),
            col("size").alias("n_shingles"),
            component.alias("component_id"),
            (component == col("node")).alias("kept"),
        )

    return stage_with_cleanup(docs.sparkSession, build_groups).rows


def _linked_components(
    distinct_sets: DataFrame, texts: DataFrame, rule: NearDedupConfig
) -> MaterializedFrame:
    """Label every node that has a match with the minimum node id of its connected component."""
    candidates = stage(_find_candidate_nodes(distinct_sets, rule)).rows
    nodes = stage(candidates.select("node"))
    sketches = stage(
        bloom_semi_join(distinct_sets.select("node", "sketch"), nodes, "node")
    ).rows
    texts = stage(bloom_semi_join(texts, nodes, "node")).rows

    dense_texts = bloom_semi_join(
        texts, candidates.filter("crowded").select("node"), "node"
    )
    dense_sets = _compute_sketches(dense_texts, rule, size=None).selectExpr(
        "node", "size", "sketch AS values"
    )
    prefixes = crowds.build_prefix_index(dense_sets, rule.percent)

    # Pairs from the prefix index already satisfy an exact bound, so they skip the Jaccard estimate.
    likely_pairs = _filter_by_estimated_jaccard(
        _find_candidate_pairs(candidates, rule), sketches, rule
    )
    initial_pairs = stage(
        likely_pairs.union(crowds.pivot_pairs(prefixes)).distinct()
    ).rows
    edges = _verified(initial_pairs, texts, rule)
    components = _label_by_min_node(edges)
    remaining_pairs = stage(
        crowds.cross_component_pairs(prefixes, components).subtract(initial_pairs)
    ).rows
    if (
        remaining_pairs.isEmpty()
        or (new_edges := _verified(remaining_pairs, texts, rule)).isEmpty()
    ):
        return components
    return _label_by_min_node(edges.union(new_edges))


def _compute_sketches(
    texts: DataFrame, rule: NearDedupConfig, size: int | None
) -> DataFrame:
    """Compute each shingle set's size, digest and `size` smallest hashes, sorted (all if None)."""

    @arrays.releasing
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            data, bounds = arrays.concat_texts(
                [text.lower() for text in arrays.to_utf8_bytes(batch["text"])]
            )
            words = arrays.find_words(data)
            shingle_sets = [
                arrays.distinct(
                    arrays.hash_windows(hashes, rule.shingle_words).view(np.int64)
                )
                for hashes in np.split(
                    words.hashes, np.searchsorted(words.starts, bounds[1:-1])
                )
            ]
            columns = {
                "node": batch["node"],
                "size": [len(values) for values in shingle_sets],
                "digest": [
                    xxh3_128_digest(values.tobytes()) for values in shingle_sets
                ],
                "sketch": arrays.to_list_array(
                    [values[:size] for values in shingle_sets]
                ),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        sketch_batches, "node long, size long, digest binary, sketch array<long>"
    )


def _find_candidate_nodes(distinct_sets: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Return nodes sharing enough indexed hashes to match, with their hashes in short posting lists.

    A node is flagged `crowded` if its long posting lists alone could supply the required overlap.
    """
    indexed_hash = explode(F.slice("sketch", 1, rule.listed)).alias("value")
    postings = distinct_sets.select("node", "size", indexed_hash)
    posting_counts = postings.groupBy("value").count().filter(col("count") > 1)
    is_short_list = col("count") <= rule.short_list
    return (
        matching(postings, posting_counts, "value")
        .groupBy("node", "size")
        .agg(
            collect_list(when(is_short_list, col("value"))).alias("values"),
            count_if(~is_short_list).alias("in_long_lists"),
        )
        .withColumn("needed", rule.least_shared(rule.listed, col("size")))
        .filter(F.size("values") + col("in_long_lists") >= col("needed"))
        .withColumn("crowded", col("in_long_lists") >= col("needed"))
    )


def _find_candidate_pairs(candidates: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Return pairs that share enough short posting lists, allowing for overlap in long ones.

    Pairs of two `crowded` nodes are handled by `crowds`.
    """
    member = struct("node", "size", "in_long_lists", "needed", "crowded")
    value = explode("values").alias("value")
    left, right = (candidates.select(member.alias(end), value) for end in ("a", "b"))
    a, b = col("a"), col("b")
    min_overlap = greatest(a.needed, b.needed) - least(a.in_long_lists, b.in_long_lists)
    return (
        left.join(right, "value")
        .filter((a.node < b.node) & ~(a.crowded & b.crowded))
        .filter(100 * least(a.size, b.size) >= rule.percent * greatest(a.size, b.size))
        .groupBy(a.node.alias("a"), b.node.alias("b"), min_overlap.alias("due"))
        .count()
        .filter(col("count") >= col("due"))
        .select("a", "b")
    )


def _filter_by_estimated_jaccard(
    pairs: DataFrame, sketches: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Filter pairs by overlap among their k smallest hashes, a uniform sample of their union."""
    a, b = col("sketch_a"), col("sketch_b")

    def has_min_overlap(union: Column) -> Column:
        overlap = F.size(array_intersect(union, array_intersect(a, b)))
        return overlap >= rule.least_shared(rule.sketch_size, F.size(union))

    union_sketch = F.slice(sort_array(array_union(a, b)), 1, rule.sketch_size)
    # Short posting lists limit the pairs per node, so these joins cannot be skewed.
    joined = pairs.join(_alias_pair_side(sketches, "a"), "a").join(
        _alias_pair_side(sketches, "b"), "b"
    )
    return joined.filter(bind_once(union_sketch, has_min_overlap)).select("a", "b")


def _verified(pairs: DataFrame, texts: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Return pairs whose exact Jaccard similarity, on unhashed shingles, meets the threshold."""

    def build_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*[words[n:] for n in range(min(rule.shingle_words, len(words)))])
        )

    def is_similar(a: bytes, b: bytes) -> bool:
        left, right = build_shingles(a), build_shingles(b)
        overlap = len(left & right)
        return 100 * overlap >= rule.percent * (len(left) + len(right) - overlap)

    @arrays.releasing
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text_a"):
            pair_texts = arrays.to_utf8_bytes(batch["text_a"]), arrays.to_utf8_bytes(
                batch["text_b"]
            )
            yield batch.select(["a", "b"]).filter(list(map(is_similar, *pair_texts)))

    for end in ("a", "b"):
        pairs = shuffle_lookup(pairs, _alias_pair_side(texts, end), end)
    return stage(pairs.mapInArrow(verify_batches, "a long, b long")).rows


def _alias_pair_side(df: DataFrame, end: str) -> DataFrame:
    """Rename a DataFrame's two columns, `node` and a value, for joining to one side of a pair."""
    return df.toDF(end, f"{df.columns[1]}_{end}")


def _label_by_min_node(edges: DataFrame) -> MaterializedFrame:
    labels = stage(connected_components(edges)).rows
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("least"))
    return stage(
        lookup(labels, min_nodes, "component").selectExpr("node", "least AS component")
    )
