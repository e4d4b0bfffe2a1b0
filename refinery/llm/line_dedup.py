"""Remove exact and near-duplicate lines across the corpus.

A bucket is a connected component of lines with similar lengths and close SimHashes, so every
matching pair falls within one bucket. Buckets are built from lengths and fingerprints alone (see
`hamming`), and line text is shuffled only for lines that have a close neighbour.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from refinery.llm import arrays, hamming, simhash
from refinery.llm.documents import (
    join_annotations,
    bind_once,
    deduplicate_by_id,
    unpack_doc,
)
from refinery.operators.bloom import bloom_inner_join
from refinery.operators.components import connected_components
from refinery.operators.lookup import lookup, matching
from refinery.session import task_rows
from refinery.sources.scratch import stage, stage_with_cleanup

# Fingerprints are small, so this many count as one regular row when sizing tasks.
_FINGERPRINTS_PER_ROW = 40
_TASKS_PER_CORE = 3
_LINK_BATCH_SIZE = 4000


class LineSimilarity(NamedTuple):
    """Similarity settings. Two lines match if they satisfy both `max_bits_apart` and `percent`.

    blocks: minimum number of blocks the search splits the 128 bits into. More blocks mean fewer
        keys per line but larger buckets; results are unaffected.
    max_bits_apart: maximum Hamming distance between the fingerprints.
    percent: minimum edit similarity between the normalised lines.
    """

    blocks: int = 3
    max_bits_apart: int = 24
    percent: int = 80


def dedup_lines(
    docs: DataFrame, rule: LineSimilarity = LineSimilarity(), tile_lines: int = 2000
) -> DataFrame:
    """Rewrite `text`, keeping only the first occurrence in each cluster of matching lines.

    Occurrences are ordered by doc_id and line number. Lines are split on \\n and compared after
    `simhash.normalise_text`; lines without a letter or digit are always kept. Adds
    `n_lines_removed`. Buckets larger than `tile_lines` are split, which does not affect results.

    Null text stays null, and text with all lines removed becomes empty. Null and duplicate ids are
    handled by `deduplicate_by_id`. Other columns are preserved, and an existing `n_lines_removed`
    column is overwritten. Empty input returns an empty DataFrame.
    """
    docs = deduplicate_by_id(docs)

    def find_retained_lines() -> DataFrame:
        position = struct("doc_id", "line")
        wordless_key = when(col("digest").isNull(), position)
        distinct_lines = stage(
            _fingerprint_lines(docs)
            .groupBy("digest", "high", "low", "length", wordless_key)
            .agg(F.min(position).alias("first"))
            .select("first.*", "high", "low", "length")
            .withColumn("node", monotonically_increasing_id())
        ).rows
        duplicates = _find_near_duplicates(
            distinct_lines.filter(col("high").isNotNull()), docs, rule, tile_lines
        )
        flagged_lines = distinct_lines.select("doc_id", "line").unionByName(
            duplicates.withColumnRenamed("line", "copy"), allowMissingColumns=True
        )
        kept_indices = sort_array(
            array_except(collect_list("line"), collect_list("copy"))
        )
        return flagged_lines.groupBy(col("doc_id").alias("key")).agg(
            kept_indices.alias("kept")
        )

    def rebuild_text(lines: Column) -> Column:
        kept_indices = coalesce("kept", array())
        text = array_join(transform(kept_indices, lambda index: lines[index]), "\n")
        removed_count = (size(lines) - size(kept_indices)).cast("long")
        return when(
            lines.isNotNull(),
            struct(text.alias("text"), removed_count.alias("removed")),
        )

    annotated = join_annotations(
        docs, stage_with_cleanup(docs.sparkSession, find_retained_lines), col("doc_id")
    )
    annotated = annotated.withColumn(
        "new", bind_once(split("doc.text", "\n"), rebuild_text)
    )
    n_removed = coalesce("new.removed", lit(0))
    return unpack_doc(annotated, text=col("new.text"), n_lines_removed=n_removed)


def _fingerprint_lines(docs: DataFrame) -> DataFrame:
    """Compute each normalised line's `length`, plus `digest` and SimHash (high, low) if non-empty."""

    @arrays.releasing
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            texts = arrays.to_utf8_bytes(batch["text"])
            n_lines = np.array([text.count(b"\n") + 1 for text in texts])
            lines = simhash.normalise_text(b"\n".join(texts)).split(b"\n")
            has_words, nonempty_lines = np.array(list(map(bool, lines))), list(
                filter(None, lines)
            )
            hashes = np.zeros((3, len(lines)), np.uint64)
            hashes[0, has_words] = np.fromiter(
                map(xxh3_64_intdigest, nonempty_lines), np.uint64
            )
            hashes[1:, has_words] = simhash.compute_fingerprints(nonempty_lines)
            positions = np.repeat(
                batch["doc_id"].to_numpy(), n_lines
            ), arrays.concat_ranges(n_lines)
            hash_columns = [
                pa.array(column.view(np.int64), mask=~has_words) for column in hashes
            ]
            lengths = pc.utf8_length(pa.array(lines, pa.string()))
            names = ["doc_id", "line", "digest", "high", "low", "length"]
            yield pa.record_batch([*positions, *hash_columns, lengths], names)

    schema = "doc_id long, line long, digest long, high long, low long, length int"
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        fingerprint_batches, schema
    )


def _find_near_duplicates(
    lines: DataFrame, docs: DataFrame, rule: LineSimilarity, tile_lines: int
) -> DataFrame:
    """Return (doc_id, line) for all but the first line of each near-duplicate cluster.

    `lines` holds distinct lines as (doc_id, line, high, low, length, node).
    """
    buckets = connected_components(_find_hamming_edges(lines, rule))
    candidates_by_doc = (
        matching(lines, buckets.withColumnRenamed("component", "bucket"), "node")
        .groupBy("doc_id")
        .agg(
            collect_list(struct("line", "high", "low", "node", "bucket")).alias(
                "wanted"
            )
        )
    )

    def attach_line_text(texts: Column) -> Column:
        return transform(
            "wanted", lambda entry: entry.withField("text", texts[entry.line])
        )

    members = stage(
        bloom_inner_join(
            docs.select("doc_id", "text"), candidates_by_doc, "doc_id"
        ).select("doc_id", inline(bind_once(split("text", "\n"), attach_line_text)))
    ).rows
    positions = members.select("node", struct("doc_id", "line").alias("place"))
    clustered = matching(positions, _cluster_buckets(members, rule, tile_lines), "node")
    first_occurrences = clustered.groupBy("component").agg(
        F.min("place").alias("place")
    )
    return clustered.join(first_occurrences, "place", "left_anti").select("place.*")


def _find_hamming_edges(lines: DataFrame, rule: LineSimilarity) -> DataFrame:
    """Return edges (a, b) connecting all lines with close fingerprints and compatible lengths.

    Each line has about a thousand keys, so keys are generated inside tasks and only fingerprints
    are shuffled. Each search partition is one task. When there are few search partitions, the
    masks of each are split across several tasks.
    """
    spark, n_lines = lines.sparkSession, lines.count()
    n_shards = max(
        2, math.ceil(2 * n_lines / (_FINGERPRINTS_PER_ROW * task_rows(spark)))
    )
    assigned, n_partitions = _assign_search_partitions(lines, n_shards, rule.percent)
    cores = min(spark.sparkContext.defaultParallelism, n_lines // _LINK_BATCH_SIZE + 1)
    n_splits = min(cores, math.ceil(_TASKS_PER_CORE * cores / n_partitions))

    @arrays.releasing
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Grow the buffers in place so the task never holds two copies of its lines.
        nodes, fingerprint_bytes, lengths = bytearray(), bytearray(), bytearray()
        for batch in batches:
            split_index = batch["task"][0].as_py() % n_splits
            nodes += batch["node"].to_numpy().tobytes()
            fingerprint_bytes += _fingerprint_array(batch).T.tobytes()
            lengths += batch["length"].to_numpy().tobytes()
        if not nodes:
            return
        nodes, fingerprints = (
            np.frombuffer(nodes, np.int64),
            np.frombuffer(fingerprint_bytes, (np.uint64, 2)).T,
        )
        span = _max_row_distance(np.frombuffer(lengths, np.int32), rule.percent)
        del lengths
        masks = hamming.cheapest_masks(rule.max_bits_apart, rule.blocks, span)
        masks = np.concatenate(
            [mask_group for _, mask_group in hamming.group_masks(masks, len(nodes))]
        )
        task_masks = np.array_split(masks, n_splits)[split_index]
        roots = hamming.cluster_fingerprints(
            fingerprints, task_masks, rule.max_bits_apart, span
        )
        is_non_root = roots != np.arange(len(roots), dtype=roots.dtype)
        yield pa.record_batch(
            [nodes[is_non_root], nodes[roots[is_non_root]]], ["a", "b"]
        )

    task_id = (col("meeting") * n_splits + col("share")).cast("int")
    return stage(
        assigned.withColumn("share", explode(sequence(lit(0), lit(n_splits - 1))))
        .select("node", "high", "low", "length", task_id.alias("task"))
        .repartitionById(n_partitions * n_splits, col("task"))
        .sortWithinPartitions("length")
        .mapInArrow(find_edges, "a long, b long")
    ).rows


def _assign_search_partitions(
    lines: DataFrame, n_shards: int, percent: int
) -> tuple[DataFrame, int]:
    """Return lines replicated to their search partitions (`meeting`), and the partition count.

    Each extra character costs one edit, so the shorter of two matching lines has at least `percent`
    of the longer line's length. Any two such lines share a search partition.

    Lines are range-partitioned by length into even shards, with ties broken by hash. Each search
    partition covers a pair of shards. All lines of a shard go to its pairing with the next shard
    (the previous one for the last shard). A line goes to any other pairing only if its length is
    compatible with the other shard's length range.
    """
    if n_shards == 2:
        return lines.withColumn("meeting", lit(0)), 1
    length = col("length").cast("long")
    tiebreaker = pmod(xxhash64("doc_id", "line"), lit(1 << 20)) / (1 << 20)
    lines = lines.withColumn("rank", length + tiebreaker)
    quantiles = lines.approxQuantile(
        "rank", [n / n_shards for n in range(1, n_shards)], 0.01 / n_shards
    )
    # Shard n holds lengths from bounds[n] to bounds[n + 1], inclusive.
    bounds = [0, *map(int, quantiles), 1 << 31]
    pair_counts = [
        sum(
            percent * min_length <= 100 * max_length
            for min_length in bounds[shard + 2 : -1]
        )
        + 1
        for shard, max_length in enumerate(bounds[1:-1])
    ]

    def get_element(values: list[int], index: Column) -> Column:
        return lit(values).cast("array<long>")[index]

    own, other = col("own"), col("other")
    is_primary_pair = other == when(own < n_shards - 1, own + 1).otherwise(own - 1)
    long_enough = percent * get_element(bounds, other) <= 100 * length
    short_enough = percent * length <= 100 * get_element(bounds, other + 1)
    partition_id = (
        get_element([0, *accumulate(pair_counts)], least(own, other))
        + F.abs(own - other)
        - 1
    )
    assigned = (
        lines.withColumn(
            "own", size(F.filter(lit(quantiles), lambda bound: bound <= col("rank")))
        )
        .withColumn("other", explode(sequence(lit(0), lit(n_shards - 1))))
        .filter(is_primary_pair | (own != other) & long_enough & short_enough)
    )
    return assigned.withColumn("meeting", partition_id), sum(pair_counts)


def _max_row_distance(lengths: np.ndarray, percent: int) -> int:
    """Return an upper bound on the row distance between matching lines, given ascending `lengths`."""
    bounds = arrays.run_bounds(lengths)
    unique_lengths = lengths[bounds[:-1]].astype(np.int64)
    return int(
        (
            bounds[1:]
            - bounds[np.searchsorted(100 * unique_lengths, percent * unique_lengths)]
        ).max()
    )


def _cluster_buckets(
    members: DataFrame, rule: LineSimilarity, tile_lines: int
) -> DataFrame:
    """Cluster the lines within each bucket and return (node, component).

    Large buckets are first clustered chunk by chunk, which merges most of a heavily duplicated
    line's variants. Any missing edge has an endpoint outside the bucket's largest component, so a
    second pass compares only those remaining lines against every chunk.
    """

    def count_chunks(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("bucket").agg(ceil(count("*") / tile_lines).alias(count_col))

    def assign_chunk(count_col: str) -> Column:
        return pmod(xxhash64("node", "bucket"), coalesce(count_col, lit(1)))

    def explode_chunks(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    large_buckets = stage(count_chunks(members, "chunks").filter(col("chunks") > 1))
    tiles = lookup(members, large_buckets, "bucket").withColumns(
        {"chunk": assign_chunk("chunks"), "party": lit(0), "component": col("node")}
    )
    edges = _find_tile_edges(tiles, members.count(), rule)
    if large_buckets.rows.isEmpty():
        return connected_components(edges)

    clustered = lookup(
        matching(members, large_buckets, "bucket"), connected_components(edges), "node"
    )
    clustered = clustered.withColumn("component", coalesce("component", "node"))
    component_sizes = clustered.groupBy("bucket", "component").count().groupBy("bucket")
    largest = component_sizes.agg(
        F.max(struct("count", "component"))["component"].alias("largest")
    )
    outside_largest = col("component") != col("largest")
    clustered = lookup(clustered, largest, "bucket")
    clustered = stage(
        matching(
            clustered,
            count_chunks(clustered.filter(outside_largest), "parties"),
            "bucket",
        )
    ).rows
    targets = clustered.withColumn("chunk", assign_chunk("chunks")).withColumn(
        "party", explode_chunks("parties")
    )
    probes = clustered.filter(outside_largest).withColumn(
        "party", assign_chunk("parties")
    )
    tiles = targets.unionByName(probes.withColumn("chunk", explode_chunks("chunks")))
    return connected_components(
        edges.union(_find_tile_edges(tiles, tiles.count(), rule))
    )


def _find_tile_edges(tiles: DataFrame, n_rows: int, rule: LineSimilarity) -> DataFrame:
    """Return edges (a, b) connecting the matching lines within each tile (bucket, chunk, party)."""

    def find_edges(table: pa.Table) -> pa.Table:
        table = table.sort_by("tile")
        texts = [
            line.decode()
            for batch in arrays.slices(table.to_batches())
            for line in simhash.normalise_text(
                b"\n".join(arrays.to_utf8_bytes(batch["text"]))
            ).split(b"\n")
        ]
        fingerprints = _fingerprint_array(table)
        components = table["component"].to_numpy()
        edges = [
            (start + a, start + b)
            for start, end in pairwise(
                arrays.run_bounds(table["tile"].to_numpy()).tolist()
            )
            for a, b in _spanning_edges(
                texts[start:end],
                fingerprints[:, start:end],
                components[start:end],
                rule,
            )
        ]
        endpoints = table["node"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2)]
        return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})

    tile_id = xxhash64("bucket", "chunk", "party")
    batch_id = pmod(tile_id, lit(n_rows // _LINK_BATCH_SIZE + 1))
    columns = "bucket", "node", "component", "high", "low", "text"
    tile_batches = tiles.select(
        *columns, tile_id.alias("tile"), batch_id.alias("bundle")
    ).groupBy("bundle")
    return stage(tile_batches.applyInArrow(find_edges, "a long, b long")).rows


def _spanning_edges(
    texts: list[str],
    fingerprints: np.ndarray,
    components: np.ndarray,
    rule: LineSimilarity,
) -> Iterator[tuple[int, int]]:
    """Yield only edges that merge components, so n near-duplicates take about n comparisons."""
    components = components.copy()
    for row in range(1, len(texts)):
        distances = simhash.hamming_distance(
            fingerprints[:, :row], fingerprints[:, row]
        )
        candidates = np.flatnonzero(distances <= rule.max_bits_apart)
        while len(candidates := candidates[components[candidates] != components[row]]):
            candidate = candidates[0]
            candidates = candidates[1:]
            if simhash.is_edit_similar(texts[row], texts[candidate], rule.percent):
                components[components == components[row]] = components[candidate]
                yield row, candidate


def _fingerprint_array(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.array([rows["high"].to_numpy(), rows["low"].to_numpy()]).view(np.uint64)
