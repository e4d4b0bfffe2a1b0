"""Vectorized NumPy helpers for tokenizing and hashing batches of text on executors."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Words(NamedTuple):
    """Start offsets and hashes of words delimited by ASCII whitespace."""

    starts: np.ndarray
    hashes: np.ndarray


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `size` bytes to bound task memory."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        offsets = run_bounds(np.cumsum(lengths, dtype=np.int64) // size)
        for start, end in zip(offsets, offsets[1:]):
            yield batch.slice(start, end - start)


def releasing(task: BatchTransform) -> BatchTransform:
    """Wrap a batch transform to release unused memory to the OS when it finishes.

    Python workers are reused across tasks. Without this, their allocators keep each worker near
    its peak memory usage while it sits idle during later stages of the job.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def concat_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with a newline after each. Return the byte array and boundary offsets."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    return data, np.cumsum([0, *[len(text) + 1 for text in texts]])


def find_words(data: np.ndarray) -> Words:
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))
    return Words(boundaries[::2], hash_ranges(data, boundaries[::2], boundaries[1::2]))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range, in 8-byte blocks."""
    grams = byte_8grams(data)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(grams[positions] & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64)
        )

    sizes = (ends - starts).astype(np.int64, copy=False)
    hashes = hash_blocks(starts, sizes)
    multi_block_ids = np.flatnonzero(sizes > 8)
    n_extra_blocks = (sizes[multi_block_ids] - 1) >> 3
    range_ids = np.repeat(multi_block_ids, n_extra_blocks)
    offsets = 8 + 8 * concat_ranges(n_extra_blocks)
    np.add.at(
        hashes,
        range_ids,
        hash_blocks(starts[range_ids] + offsets, sizes[range_ids] - offsets),
    )
    return hashes


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` hashes. Shorter non-empty input is one window."""
    window_size = max(1, min(window_size, len(hashes)))
    n_windows = len(hashes) - window_size + 1
    combined = hashes[:n_windows]
    for offset in range(1, window_size):
        combined = (
            combined * np.uint64(0x9E3779B97F4A7C15)
            + hashes[offset : offset + n_windows]
        )
    return mix64(combined)


def byte_8grams(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each offset as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, then the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted unique values. For hashes, sorting is several times faster than np.unique."""
    sorted_values = np.sort(values)
    return sorted_values[run_bounds(sorted_values)[:-1]]


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(n)` for each n in `counts`."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))
