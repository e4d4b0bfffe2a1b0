"""Exact substring deduplication: remove every long byte string that is repeated in the corpus.

Suffixes are bucketed by their anchor (minimizer): the q-gram with the lowest hash in their first
`min_bytes` bytes. Suffixes that share a prefix of that length have the same anchor, so buckets can
be sorted independently. Adjacent suffixes usually share an anchor and are grouped into one segment,
about one row per 70 bytes. A segment's bytes are shuffled only if its bucket has another segment.
Tasks then sort their buckets by bucket-pointer refinement.

Identical segments are counted and deduplicated. A bucket that is still too large for a task is
repartitioned with longer anchors, until the anchor spans all `min_bytes` bytes.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    length,
    lit,
    pmod,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from refinery.functions.fields import total
from refinery.llm import arrays
from refinery.llm.bucket_pointers import find_repeated_suffixes
from refinery.llm.documents import (
    join_annotations,
    bind_once,
    merge_spans,
    deduplicate_by_id,
    unpack_doc,
)
from refinery.operators.bloom import bloom_inner_join
from refinery.operators.lookup import matching
from refinery.sources.scratch import stage, stage_with_cleanup

MIN_BYTES = 200
_SUFFIXES_PER_STEP = 1 << 15
_SUFFIXES_PER_SEGMENT = 1 << 10
_SORT_BATCH_SIZE = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15
_SEGMENTS_DDL = "doc_id long, origin long, start long, length long, anchor long, digest long, uses long"


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_bytes: int = 1 << 19
) -> DataFrame:
    """Add `removed` (maximal half-open spans of repeated bytes) and `kept` (the remaining bytes).

    A byte is repeated if it is in a `min_bytes`-byte UTF-8 substring that also occurs elsewhere, in
    any document. All occurrences are removed. A span may split a character, so `kept` is binary.
    `bucket_bytes` limits the bytes sent to a task per anchor and does not affect the result.

    Null text is treated as empty. `deduplicate_by_id` handles null and duplicate ids. Other columns
    pass through, but `removed` and `kept` are overwritten. Empty input produces empty output.
    """
    docs = deduplicate_by_id(docs)

    def build_spans() -> DataFrame:
        spans = merge_spans(_find_repeated_spans(docs, min_bytes, bucket_bytes))
        return spans.withColumnRenamed("doc_id", "key")

    df = join_annotations(
        docs, stage_with_cleanup(docs.sparkSession, build_spans), col("doc_id")
    )
    removed = coalesce("spans", array())
    kept_bytes = bind_once(
        _utf8(col("doc.text")), lambda data: _remove_spans(data, removed)
    )
    return unpack_doc(df, removed=removed, kept=kept_bytes)


def _find_repeated_spans(
    docs: DataFrame, min_bytes: int, bucket_bytes: int
) -> DataFrame:
    """Return the repeated spans as (doc_id, start, end). Spans may overlap.

    A piece holds the `bytes` at offset `origin` of a text: the whole text in the first pass, then a
    segment of an oversized bucket. Segments are deduplicated by content, keeping the first.
    """
    origin = lit(0).cast("long").alias("origin")
    end = (col("start") + col("length")).alias("end")
    pieces = docs.select(
        col("doc_id").cast("long"), origin, _utf8(col("text")).alias("bytes")
    )
    anchor_bytes = math.ceil(min_bytes / 3)
    span_dfs = []
    while True:
        segments = _find_shared_segments(pieces, min_bytes, anchor_bytes)
        first = F.min(struct("doc_id", "origin", "start", "length", "uses")).alias(
            "first"
        )
        deduped = stage(
            segments.groupBy("content").agg(first, count("*").alias("copies"))
        ).rows
        duplicates = deduped.filter(col("copies") > 1).select("content")
        span_dfs.append(
            matching(segments, duplicates, "content").select("doc_id", "start", end)
        )

        deduped = deduped.select("content.anchor", "first.*")
        buckets = stage(
            deduped.groupBy("anchor")
            .agg(F.sum("length").alias("weight"), F.sum("uses").alias("all_uses"))
            .filter(col("all_uses") > 1)
        )
        fits = (col("weight") <= bucket_bytes) | lit(anchor_bytes == min_bytes)
        bucket_stats = buckets.rows.agg(
            total(when(fits, col("weight"))), count_if(~fits)
        )
        n_bytes, n_oversized = bucket_stats.first()
        batch_id = when(
            fits, pmod(xxhash64("anchor"), lit(n_bytes // _SORT_BATCH_SIZE + 1))
        )
        batched = matching(deduped, buckets, "anchor").withColumn("bundle", batch_id)
        fetched = _with_segment_bytes(batched, pieces)
        if not n_oversized:
            return reduce(
                DataFrame.union,
                span_dfs,
                _find_repeats_by_suffix_sort(fetched, min_bytes),
            )

        fetched = stage(fetched).rows
        span_dfs.append(
            _find_repeats_by_suffix_sort(
                fetched.filter("bundle IS NOT NULL"), min_bytes
            )
        )
        pieces = fetched.filter("bundle IS NULL").selectExpr(
            "doc_id", "start AS origin", "bytes"
        )
        pieces = stage(pieces).rows
        anchor_bytes = min_bytes - (min_bytes - anchor_bytes) // 3


def _find_shared_segments(
    pieces: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once. `content` is a 128-bit hash."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = _Segmenter(min_bytes, anchor_bytes)
        names = [column.split()[0] for column in _SEGMENTS_DDL.split(",")]
        for batch in arrays.slices(batches, "bytes"):
            rows = zip(*[column.to_pylist() for column in batch.columns])
            if tables := [table for row in rows for table in segmenter.segments(*row)]:
                yield pa.record_batch(list(np.concatenate(tables, axis=1)), names)

    def build_shared_segments() -> DataFrame:
        segments = stage(pieces.mapInArrow(segment_batches, _SEGMENTS_DDL)).rows
        anchors = (
            segments.groupBy("anchor")
            .agg(F.sum("uses").alias("n"))
            .filter(col("n") > 1)
        )
        segments = bloom_inner_join(segments, anchors.select("anchor"), "anchor")
        return segments.withColumn("content", struct("anchor", "digest")).drop(
            "anchor", "digest"
        )

    return stage_with_cleanup(pieces.sparkSession, build_shared_segments).rows


class _Segmenter:
    """Splits a piece into segments: runs of suffixes, truncated to `min_bytes`, with one anchor."""

    def __init__(self, min_bytes: int, anchor_bytes: int):
        self.min_bytes = min_bytes
        self.anchor_bytes = anchor_bytes
        max_len = _SUFFIXES_PER_STEP + min_bytes
        self.places = np.arange(max_len, dtype=np.uint64)
        self.powers = np.cumprod(np.full(max_len, _HASH_BASE, np.uint64))
        self.inverse_powers = np.cumprod(
            np.full(max_len, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def segments(self, doc_id: int, origin: int, piece: bytes) -> Iterator[np.ndarray]:
        """Yield columnar tables of segments. `uses` counts the anchor's positions in a segment."""
        for offset in range(0, len(piece) - self.min_bytes + 1, _SUFFIXES_PER_STEP):
            data = piece[offset : offset + _SUFFIXES_PER_STEP + self.min_bytes - 1]
            hashes = self._gram_hashes(np.frombuffer(data, np.uint8))
            anchor_positions = self._least_in_reach(hashes)
            bounds = arrays.run_bounds(anchor_positions)
            anchors = hashes[anchor_positions[bounds[:-1]]]
            # In periodic text the anchor changes position but not value, so no new segment is needed.
            block_ids = (bounds[:-1] // _SUFFIXES_PER_SEGMENT).astype(np.uint64)
            runs = arrays.run_bounds(anchors + block_ids)
            starts, ends = bounds[runs[:-1]], bounds[runs[1:]] + self.min_bytes - 1
            digests = [
                xxh3_64_intdigest(data[a:b])
                for a, b in zip(starts.tolist(), ends.tolist())
            ]
            table = np.empty((7, len(starts)), np.int64)
            table[0], table[1] = doc_id, origin
            table[2], table[3] = origin + offset + starts, ends - starts
            table[4] = anchors[runs[:-1]].view(np.int64)
            table[5], table[6] = np.array(digests, np.uint64).view(np.int64), np.diff(
                runs
            )
            yield table

    def _gram_hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute a polynomial rolling hash of every q-gram using prefix sums."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers[: len(data)], out=prefix_sums[1:])
        gram_sums = prefix_sums[self.anchor_bytes :] - prefix_sums[: -self.anchor_bytes]
        return arrays.mix64(gram_sums * self.inverse_powers[: len(gram_sums)])

    def _least_in_reach(self, hashes: np.ndarray) -> np.ndarray:
        """Return each suffix's anchor position: its first q-gram with the lowest top 32 hash bits."""
        minima = (hashes & np.uint64(0xFFFFFFFF00000000)) | self.places[: len(hashes)]
        width = 1
        window_size = self.min_bytes - self.anchor_bytes + 1
        while width < window_size:
            shift = min(width, window_size - width)
            minima = np.minimum(minima[:-shift], minima[shift:])
            width = width + shift
        return minima.astype(np.uint32)


def _with_segment_bytes(segments: DataFrame, pieces: DataFrame) -> DataFrame:
    """Join segments to their source pieces and extract each segment's bytes."""
    join_key = struct("doc_id", "origin").alias("piece")
    segments_by_piece = segments.groupBy(join_key).agg(
        collect_list(struct("bundle", "start", "length")).alias("wanted")
    )

    def extract(data: Column) -> Column:
        def with_bytes(segment: Column) -> Column:
            start = segment.start - col("piece.origin")
            return segment.withField(
                "bytes", _slice_bytes(data, start, start + segment.length)
            )

        return transform("wanted", with_bytes)

    df = bloom_inner_join(pieces.select(join_key, "bytes"), segments_by_piece, "piece")
    return df.select("piece.doc_id", inline(bind_once(col("bytes"), extract))).drop(
        "length"
    )


def _find_repeats_by_suffix_sort(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Sort the suffixes in each `bundle` (a batch of whole buckets) and return repeated spans."""

    def find_spans(group: pa.Table) -> pa.Table:
        data, bounds = arrays.concat_texts(arrays.to_utf8_bytes(group["bytes"]))
        suffix_lengths = np.repeat(bounds[1:] - 1, np.diff(bounds)) - np.arange(
            len(data)
        )
        is_repeated = find_repeated_suffixes(data, suffix_lengths, min_bytes)
        edges = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        segment_idx = np.searchsorted(bounds, edges[::2], side="right") - 1
        offsets = group["start"].to_numpy()[segment_idx] - bounds[segment_idx]
        spans = {
            "start": edges[::2] + offsets,
            "end": edges[1::2] + offsets + min_bytes - 1,
        }
        return pa.table({"doc_id": group["doc_id"].to_numpy()[segment_idx], **spans})

    return segments.groupBy("bundle").applyInArrow(
        find_spans, "doc_id long, start long, end long"
    )


def _utf8(text: Column) -> Column:
    return coalesce(text, lit("")).cast("binary")


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, (start + 1).cast("int"), (end - start).cast("int"))


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the gaps between spans, via strings because Spark cannot join binary arrays."""
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], length(data).cast("long"))
    gaps = zip_with(
        starts, ends, lambda start, end: _slice_bytes(data, start, end).cast("string")
    )
    return array_join(gaps, "").cast("binary")
