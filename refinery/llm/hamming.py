"""Cluster fingerprints within a Hamming radius using covering masks (Pagh, 2016).

The bits are split into blocks whose ranks sum to more than the radius, so for any two close
fingerprints, some block of rank r has fewer than r differing bits. Each bit position in that block
is labelled with an r-bit vector. Each nonzero r-bit vector defines a mask: the positions whose
labels have an odd dot product with it. For any set of fewer than r labels, some nonzero vector is
orthogonal to all of them over GF(2), and the two fingerprints are equal under its mask. There are
therefore no false negatives.
"""

import math
from collections.abc import Iterator

import numpy as np

from refinery.llm import arrays, simhash

_MAX_RANK = 9
_MAX_CELL_BITS = 6
_DENSE_THRESHOLD = 256
# Building and sorting a key costs about as much as comparing this many pairs.
_PAIRS_PER_KEY = 4
# Common words make unrelated lines agree in a little more than half of their bits.
_AGREEMENT = 0.53
_PAIR_BATCH_SIZE = 1 << 16
_ROW_BATCH_SIZE = 1 << 16

_PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def covering_masks(radius: int, n_blocks: int) -> np.ndarray:
    """Build masks (high, low) so that fingerprints within `radius` are equal under at least one."""
    n_blocks = min(max(n_blocks, math.ceil((radius + 1) / _MAX_RANK)), radius + 1)
    masks = []
    for block in range(n_blocks):
        vectors = np.arange(1, 1 << len(range(block, radius + 1, n_blocks)))
        parity = np.bitwise_count(vectors[:, None] & vectors) & 1
        bits = np.zeros((len(vectors), simhash.BITS), bool)
        for bit in range(block, simhash.BITS, n_blocks):
            # Any label is valid. Pick the one that widens the narrowest masks to keep buckets small.
            bits[:, bit] = parity[
                (parity * 0.5 ** bits.sum(axis=1)).sum(axis=1).argmax()
            ]
        masks.append(np.packbits(bits, axis=1).view(np.uint64))
    return np.concatenate(masks)


def cheapest_masks(radius: int, min_blocks: int, span: int) -> np.ndarray:
    """Return the covering masks with the lowest estimated cost, given `span` candidates per row."""

    def estimate_cost(masks: np.ndarray) -> float:
        return (
            _PAIRS_PER_KEY + span * _AGREEMENT ** np.bitwise_count(masks).sum(axis=1)
        ).sum()

    return min(
        (covering_masks(radius, min_blocks + extra) for extra in range(3)),
        key=estimate_cost,
    )


def group_masks(
    masks: np.ndarray, n_rows: int
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Split masks into disjoint groups that share enough bits to partition `n_rows` into small cells."""
    n_shared = min((n_rows // _ROW_BATCH_SIZE | 1).bit_length(), _MAX_CELL_BITS)
    while len(masks):
        bits = (masks[:, :, None] >> np.arange(64, dtype=np.uint64) & 1).reshape(
            len(masks), -1
        )
        in_group = np.ones(len(masks), bool)
        shared_bits = []
        while len(shared_bits) < n_shared and bits[in_group].any():
            shared_bits.append(int(bits[in_group].sum(axis=0).argmax()))
            in_group &= bits[:, shared_bits[-1]] == 1
            bits[:, shared_bits[-1]] = 0
        yield shared_bits, masks[in_group]
        masks = masks[~in_group]


def cluster_fingerprints(
    fingerprints: np.ndarray, masks: np.ndarray, radius: int, span: int | None = None
) -> np.ndarray:
    """Label each row with the smallest row index in its connected component.

    Two rows are linked if their fingerprints are within `radius` and equal under a mask. Pairs
    more than `span` rows apart may be skipped.

    Rows that differ in a bit shared by a mask group cannot be equal under any of its masks. The
    search therefore runs one cell at a time, which fits in the CPU cache and sorts half-width keys.
    """
    union_find = _UnionFind(fingerprints, radius)
    n_rows = fingerprints.shape[1]
    for shared_bits, mask_group in group_masks(masks, n_rows):
        for rows in _partition_by_bits(fingerprints, shared_bits):
            union_find.link_cell(rows, mask_group, n_rows if span is None else span)
    return union_find.roots(np.arange(n_rows, dtype=np.int32))


def _partition_by_bits(
    fingerprints: np.ndarray, bits: list[int]
) -> Iterator[np.ndarray]:
    """Yield the sorted indices of each cell of two or more rows that agree on the given bits."""
    parts = []
    for start in range(0, fingerprints.shape[1], _ROW_BATCH_SIZE):
        octets = np.ascontiguousarray(
            fingerprints.T[start : start + _ROW_BATCH_SIZE], "<u8"
        ).view(np.uint8)
        cell_ids = np.zeros(len(octets), np.uint8)
        for bit in bits:
            cell_ids += cell_ids + (octets[:, bit // 8].copy() & (1 << bit % 8) != 0)
        rows = cell_ids.argsort(kind="stable").astype(np.int32) + start
        parts.append(
            np.split(
                rows, np.bincount(cell_ids, minlength=1 << len(bits)).cumsum()[:-1]
            )
        )
    return (rows for rows in map(np.concatenate, zip(*parts)) if len(rows) > 1)


class _UnionFind:
    """Vectorized union-find over fingerprints."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._halves = np.ascontiguousarray(fingerprints.T)
        self._radius = radius
        self._parents = np.arange(fingerprints.shape[1], dtype=np.int32)

    def roots(self, rows: np.ndarray) -> np.ndarray:
        nodes = self._parents[rows]
        while ((parents := self._parents[nodes]) != nodes).any():
            self._parents[nodes] = nodes = self._parents[parents]
        self._parents[rows] = nodes
        return nodes

    def link_cell(self, rows: np.ndarray, masks: np.ndarray, span: int) -> None:
        """Union close pairs that are equal under a mask and within `span`. `rows` must be ascending."""
        halves = self._halves.take(rows, axis=0)
        words, masks = _pack_into_word(halves, masks)
        dtype = np.uint32 if len(rows) <= 2 * _ROW_BATCH_SIZE else np.uint64
        indices = np.arange(len(rows), dtype=dtype)
        index_mask = dtype((1 << (len(rows) - 1).bit_length()) - 1)
        max_gap = _max_rows_in_span(rows, span)
        for mask in masks:
            # Sorting packed (hash, index) keys is faster than argsort. Collisions only add candidates.
            keys = words & mask
            keys *= np.uint64(0x9E3779B97F4A7C15)
            keys >>= np.uint64(64 - 8 * indices.itemsize)
            keys = keys.astype(dtype, copy=False)
            keys &= ~index_mask
            keys |= indices
            keys.sort()
            keys = self._without_crowds(keys, rows, index_mask, max_gap)
            order = keys & index_mask
            pairs = _find_close_pairs(
                keys, max_gap, halves.take(order, axis=0), self._radius
            )
            for batch in _batch_pairs(pairs):
                self._join(
                    *(
                        rows.take(order.take(endpoints, mode="clip"))
                        for endpoints in batch
                    )
                )

    def _without_crowds(
        self,
        keys: np.ndarray,
        rows: np.ndarray,
        index_mask: np.unsignedinteger,
        max_gap: int,
    ) -> np.ndarray:
        """Cluster the buckets too dense for all-pairs comparison and return the remaining keys."""
        is_dense = keys[_DENSE_THRESHOLD:] - keys[:-_DENSE_THRESHOLD] <= max_gap
        if not is_dense.any():
            return keys
        is_sparse = np.ones(len(keys), bool)
        for bucket in arrays.distinct(keys[_DENSE_THRESHOLD:][is_dense] & ~index_mask):
            bucket_slice = slice(
                keys.searchsorted(bucket),
                keys.searchsorted(bucket | index_mask, "right"),
            )
            self._link_crowd(rows[keys[bucket_slice] & index_mask])
            is_sparse[bucket_slice] = False
        return keys[is_sparse]

    def _link_crowd(self, rows: np.ndarray) -> None:
        """Cluster the rows of a dense bucket.

        Comparing adjacent rows connects most near-duplicates. Any missing edge has an endpoint
        outside the largest component, so only those rows are compared with the whole bucket.
        """
        fingerprints = self._halves.take(rows, axis=0).T.copy()
        pending = rows
        is_close = (
            simhash.hamming_distance(fingerprints[:, :-1], fingerprints[:, 1:])
            <= self._radius
        )
        self._join(rows[:-1][is_close], rows[1:][is_close])
        components, sizes = np.unique(self.roots(rows), return_counts=True)
        largest = components[[sizes.argmax()]]
        batch_size = _PAIR_BATCH_SIZE // len(rows) + 1
        while len(pending := pending[self.roots(pending) != self.roots(largest)]):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            distances = simhash.hamming_distance(
                self._halves[batch].T[:, :, None], fingerprints
            )
            batch_idx, row_idx = np.divmod(
                np.flatnonzero(distances <= self._radius), len(rows)
            )
            self._join(batch[batch_idx], rows[row_idx])

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        pending = self._parents.take(a) != self._parents.take(b)
        while pending.any():
            a = self.roots(a[pending])
            b = self.roots(b[pending])
            np.minimum.at(self._parents, np.maximum(a, b), np.minimum(a, b))
            pending = a != b


def _pack_into_word(halves: np.ndarray, masks: np.ndarray) -> list[np.ndarray]:
    """Pack each fingerprint and mask into one 64-bit word.

    The used bits of the low half are rotated into the unused bits of the high half. Bits that do
    not fit are dropped, which only adds candidates.
    """
    high, low = np.bitwise_or.reduce(masks)
    shifts = np.arange(64, dtype=np.uint64)
    shift = shifts[
        np.bitwise_count((low << shifts | low >> (64 - shifts)) & high).argmin()
    ]

    def pack(pairs: np.ndarray) -> np.ndarray:
        low_bits = pairs[:, 1] & low
        return (pairs[:, 0] & high) | (
            (low_bits << shift | low_bits >> (64 - shift)) & ~high
        )

    return [pack(halves), pack(masks)]


def _max_rows_in_span(rows: np.ndarray, span: int, step: int = 32) -> int:
    """Return an upper bound on how many of the sorted `rows` follow any one row within `span`."""
    starts = np.arange(0, len(rows), step)
    ends = rows.searchsorted(rows.take(starts + step - 1, mode="clip") + span, "right")
    return int((ends - starts).max()) - 1


def _find_close_pairs(
    keys: np.ndarray, max_gap: int, halves: np.ndarray, radius: int
) -> _PairBatches:
    """Yield index pairs within `radius`, including all whose sorted keys differ by at most `max_gap`.

    Whole arrays are compared while many keys have a candidate at the current offset. The remaining
    keys are checked at several offsets at once, which may yield pairs beyond `max_gap` or indices
    past the end of the array.
    """
    offset = 1
    while 3 * np.count_nonzero(
        has_candidate := keys[offset:] - keys[:-offset] <= max_gap
    ) > len(keys):
        hits = _indices_within_radius(halves[offset:] ^ halves[:-offset], radius)
        yield hits, hits + offset
        offset += 1
    left = np.flatnonzero(has_candidate)
    while len(left):
        width = (
            min(offset // 2, _PAIR_BATCH_SIZE // len(left))
            + min(8 * _DENSE_THRESHOLD // len(left), 64)
            + 1
        )
        right = left + np.arange(offset, offset + width)[:, None]
        hits = _indices_within_radius(
            halves.take(right, axis=0, mode="clip") ^ halves.take(left, axis=0), radius
        )
        yield left[hits % len(left)], right.take(hits)
        offset += width
        left = left[: left.searchsorted(len(keys) - offset)]
        left = left[np.flatnonzero(keys[offset:][left] - keys[left] <= max_gap)]


def _indices_within_radius(differences: np.ndarray, radius: int) -> np.ndarray:
    """Return the flat indices of the (high, low) pairs with at most `radius` bits set."""
    # View the two popcounts as one uint16. Multiplying by 257 puts their sum in the upper byte.
    counts = np.bitwise_count(differences).view(np.uint16)
    return np.flatnonzero(counts * 257 < (radius + 1) << 8)


def _batch_pairs(pairs: _PairBatches) -> _PairBatches:
    buffer, count = [], 0
    for pair in pairs:
        buffer.append(pair)
        if (count := count + len(pair[0])) >= _PAIR_BATCH_SIZE:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*buffer)))
