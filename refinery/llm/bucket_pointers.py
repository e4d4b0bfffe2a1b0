"""Fixed-depth suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from refinery.llm.arrays import byte_8grams

Q = 8


def find_repeated_suffixes(
    data: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Return a mask of the suffixes that share their first `depth` bytes with another suffix.

    `suffix_lengths` bounds each suffix, so `data` may contain multiple strings. Suffixes are first
    bucketed by their leading Q bytes. Each pass sorts every bucket by the bucket pointers at later
    offsets, packing as many as fit into a 64-bit key. The previous pass refined those pointers, so
    the compared prefix length grows geometrically. A suffix in a singleton bucket is unique and
    needs no further refinement, as is true of any suffix that points to it.
    """
    size, prefix_len = len(data), min(Q, depth)
    keys = byte_8grams(data) & np.uint64((1 << 8 * prefix_len) - 1)
    is_candidate = suffix_lengths >= prefix_len
    while True:
        pointers, n_buckets = _split_into_buckets(
            keys, np.flatnonzero(is_candidate), size + depth
        )
        if prefix_len == depth or not n_buckets:
            return pointers[:size] > 0
        bits = n_buckets.bit_length()
        offsets = sorted(
            {min(step * prefix_len, depth - prefix_len) for step in range(64 // bits)}
        )
        prefix_len += offsets[-1]
        keys = np.zeros(size, np.uint64)
        is_candidate = suffix_lengths >= prefix_len
        for offset in offsets:
            shifted_pointers = pointers[offset : offset + size]
            keys = (keys << np.uint64(bits)) | shifted_pointers
            is_candidate &= shifted_pointers > 0


def _split_into_buckets(
    keys: np.ndarray, suffixes: np.ndarray, size: int
) -> tuple[np.ndarray, int]:
    """Bucket suffixes by key. Return the pointers (0 for unique keys) and the bucket count."""
    suffixes = suffixes[np.argsort(keys[suffixes])]
    sorted_keys = keys[suffixes]
    equals_prev = np.zeros(len(suffixes) + 1, bool)
    equals_prev[1:-1] = sorted_keys[1:] == sorted_keys[:-1]
    is_bucket_start = equals_prev[1:] & ~equals_prev[:-1]
    pointers = np.zeros(size, np.uint64)
    pointers[suffixes] = np.cumsum(is_bucket_start) * (
        equals_prev[1:] | equals_prev[:-1]
    )
    return pointers, int(is_bucket_start.sum())
