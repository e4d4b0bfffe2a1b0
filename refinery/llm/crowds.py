"""Generate candidate pairs for heavily overlapping sets, where an all-pairs join is too costly.

Two optimizations prune nearly all pairs without changing the connected components. With values
sorted by ascending frequency, the first value two sets share bounds their overlap (the positional
filter of Xiao, Wang, Lin and Yu, 2008), so sets that share only boilerplate are never compared.
Pairs within a component are redundant, so once near-duplicates are linked to a pivot, only the sets
outside that component need further comparisons.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from refinery.llm import arrays
from refinery.operators.lookup import lookup, matching
from refinery.sources.scratch import MaterializedFrame, stage, stage_with_cleanup

BLOCK_VALUES = 1 << 18


def build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Index sets (node, size, values) so every pair at least `percent` similar shares a posting list.

    Each row holds a `value`, a `member` of its posting list and the list's `pivot`. A member's
    `reach` is the maximum size of a set it can match if this is their first shared value. The
    pivot is the member whose reach exceeds its size by the most.
    """

    def build_postings() -> DataFrame:
        prefixes = stage(_prefixes(stage(sets).rows, percent)).rows
        member = col("member")
        loosest_bounds = struct(
            F.min(member.size).alias("size"), F.max(member.reach).alias("reach")
        )
        summaries = prefixes.groupBy("value").agg(
            min_by(member, struct(member.size - member.reach, member.node)).alias(
                "pivot"
            ),
            loosest_bounds.alias("easiest"),
            count("*").alias("members"),
        )
        postings = matching(prefixes, summaries.filter(col("members") > 1), "value")
        return postings.filter(_passes_size_filter(member, col("easiest"))).select(
            "value", "member", "pivot"
        )

    return stage_with_cleanup(sets.sparkSession, build_postings).rows


def pivot_pairs(postings: DataFrame) -> DataFrame:
    """Return candidate pairs (a, b) between each member and the pivot of its posting list."""
    return _candidate_pairs(postings, col("member"), col("pivot"))


def cross_component_pairs(
    postings: DataFrame, components: MaterializedFrame
) -> DataFrame:
    """Return candidate pairs (a, b) that are not yet connected in `components` (node, component).

    Each pair has at least one member outside its posting list's largest component, so one side of
    the join is restricted to those members.
    """
    members = lookup(
        postings.select("value", "member", "member.node"), components, "node"
    )
    members = members.select(
        "value", "member", coalesce("component", "node").alias("component")
    )
    sizes = members.groupBy("value", "component").count()
    largest = F.max(struct("count", "component"))["component"].alias("largest")
    multi_component = (
        sizes.groupBy("value").agg(largest, count("*").alias("n")).filter(col("n") > 1)
    )
    members = stage(matching(members, multi_component, "value")).rows
    outside_largest = members.filter(col("component") != col("largest")).select(
        "value", col("member").alias("outsider"), col("component").alias("own")
    )
    joined = matching(members, outside_largest, "value").filter(
        col("component") != col("own")
    )
    return _candidate_pairs(joined, col("member"), col("outsider"))


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return each `member` with every `value` that could be the rarest it shares with a similar set.

    The sets overlap heavily, so values are pre-aggregated in blocks. Each distinct value is then
    shuffled out and back only once per block.
    """

    def count_values(block: pa.Table) -> pa.Table:
        values, counts = np.unique(
            pc.list_flatten(block["values"]).to_numpy(), return_counts=True
        )
        block_ids = np.full(len(values), block["block"][0].as_py())
        return pa.table({"block": block_ids, "value": values, "count": counts})

    def extract_prefixes(block: pa.Table, shared_counts: pa.Table) -> pa.Table:
        values_by_frequency = shared_counts.sort_by(
            [("count", "descending"), ("value", "ascending")]
        )["value"]
        ranks = pc.index_in(
            pc.list_flatten(block["values"]), values_by_frequency.combine_chunks()
        )
        entries = pa.table(
            {"row": pc.list_parent_indices(block["values"]), "rank": ranks}
        )
        entries = entries.drop_null().sort_by(
            [("row", "ascending"), ("rank", "ascending")]
        )
        rows = entries["row"].to_numpy()
        max_overlap = arrays.concat_ranges(np.diff(arrays.run_bounds(rows))) + 1
        node, size = (block[name].to_numpy()[rows] for name in ("node", "size"))
        max_match_size = max_overlap * (100 + percent) // percent - size
        value = values_by_frequency.to_numpy()[entries["rank"].to_numpy()]
        members = pa.table(
            {"value": value, "node": node, "size": size, "reach": max_match_size}
        )
        return members.filter(100 * max_overlap >= percent * size)

    n_blocks = (sets.agg(F.sum("size")).first()[0] or 0) // BLOCK_VALUES + 1
    blocks = sets.withColumn("block", pmod(xxhash64("node"), lit(n_blocks))).groupBy(
        "block"
    )
    shared_counts = (
        blocks.applyInArrow(count_values, "block long, value long, count long")
        .withColumn("count", F.sum("count").over(Window.partitionBy("value")))
        .filter(col("count") > 1)
    )
    return (
        blocks.cogroup(shared_counts.groupBy("block"))
        .applyInArrow(extract_prefixes, "value long, node long, size long, reach long")
        .select("value", struct("node", "size", "reach").alias("member"))
    )


def _passes_size_filter(a: Column, b: Column) -> Column:
    return (a.size <= b.reach) & (b.size <= a.reach)


def _candidate_pairs(rows: DataFrame, a: Column, b: Column) -> DataFrame:
    endpoints = least(a.node, b.node).alias("a"), greatest(a.node, b.node).alias("b")
    return rows.filter((a.node != b.node) & _passes_size_filter(a, b)).select(
        *endpoints
    )
