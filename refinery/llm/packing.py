"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, 2006) is online: each piece is placed
as soon as it is tokenized. Each task packs its own documents, so no shuffle is needed.
"""

from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from refinery.llm import arrays
from refinery.llm.tokenizing import ID_BYTES, broadcast_tokenizer

SEQUENCE_TOKENS = 4096
_PIECES_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")]
    + [("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())]
)
_PIECES_DDL = (
    ", ".join(f"{name} long" for name in _PIECES_SCHEMA.names[:-1]) + ", ids binary"
)


class OpenBins:
    """Track one task's partially filled bins by fill level.

    By default all of them stay open, at eight bytes each, and a document adds at most one. For
    unbounded input, `max_open` caps their number: a new bin over the limit is closed immediately.
    """

    def __init__(self, capacity: int, max_open: int | None = None):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int32)
        self._windows: dict[int, array] = defaultdict(lambda: array("q"))
        self._max_open = max_open
        self._opened = 0

    def place(self, size: int) -> tuple[int, int]:
        """Assign a piece to a bin and return the bin id and the offset within it."""
        level = self.best_level(size)
        if level:
            bin_id = self._windows[level].pop()
            self.counts[level] -= 1
        else:
            bin_id, self._opened = self._opened, self._opened + 1
        below_open_limit = self._max_open is None or self.counts.sum() < self._max_open
        if level + size < self.capacity and below_open_limit:
            self._windows[level + size].append(bin_id)
            self.counts[level + size] += 1
        return bin_id, level

    def best_level(self, size: int) -> int:
        """Return the fill level that minimises the sum of squared counts, the highest on ties.

        Level 0 opens a new bin. Empty and full bins are not counted.
        """
        source = self.counts[: self.capacity - size + 1]
        target = self.counts[size:]
        delta = 2 * (target - source + 1)
        delta[0] -= 1
        delta[-1] -= 1
        delta[1:][source[1:] == 0] = np.iinfo(delta.dtype).max
        return len(delta) - 1 - int(delta[::-1].argmin())


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    wordwise: bool = False,
    docs_per_task: int = 4096,
) -> DataFrame:
    """Return one row per packed piece: doc_id, start, length, doc_tokens, sequence_id, offset, ids.

    Each document's token ids are followed by `eos_id` and stored in `ids` as little-endian 32-bit
    integers. Only documents longer than a sequence are split, into full sequences and a remainder.
    Every row is packed, including duplicates and rows with a null id. Null text is treated as
    empty, other columns are ignored, and empty input returns an empty DataFrame. For `wordwise`,
    see `broadcast_tokenizer`.

    Small partitions are coalesced to about `docs_per_task` rows, since every task leaves a few
    bins partially filled. Rows are sorted within partitions so task retries are deterministic.
    """
    tokenize = broadcast_tokenizer(docs.sparkSession, tokenizer_file, wordwise)
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    @arrays.releasing
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(sequence_tokens)
        for batch in arrays.slices(batches, size=1 << 23):
            base_sequence_id = batch["task"][0].as_py() << 32
            pieces = []
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), tokenize(batch["text"])
            ):
                ids += eos_bytes
                n_tokens = len(ids) // ID_BYTES
                for start in range(0, n_tokens, sequence_tokens):
                    size = min(sequence_tokens, n_tokens - start)
                    bin_id, offset = bins.place(size)
                    piece_ids = ids[ID_BYTES * start : ID_BYTES * (start + size)]
                    pieces.append(
                        (
                            doc_id,
                            start,
                            size,
                            n_tokens,
                            base_sequence_id + bin_id,
                            offset,
                            piece_ids,
                        )
                    )
            yield pa.record_batch(list(map(list, zip(*pieces))), schema=_PIECES_SCHEMA)

    return (
        docs.select("doc_id", "text")
        .coalesce(max(1, docs.count() // docs_per_task))
        .sortWithinPartitions(xxhash64("doc_id"), "doc_id", "text")
        .withColumn("task", spark_partition_id())
        .mapInArrow(pack_partition, _PIECES_DDL)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int = 0, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with padded `ids`, `n_tokens`, `doc_ids` and their `offsets`.

    Sequences whose length is a power of two are left unpadded so they can be batched by length.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    length = col("n_tokens")
    pad_length = (
        when(bit_count(length) == 1, 0).otherwise(sequence_tokens - length).cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(ID_BYTES, "little").hex()), pad_length))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            concat(ids, padding).alias("ids"),
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
