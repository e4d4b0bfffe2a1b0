"""Line normalisation, 128-bit SimHash fingerprints (Charikar, 2002) and edit similarity."""

import unicodedata

import numpy as np

from refinery.llm import arrays

BITS = 128
_SPACE, _BREAK = ord(" "), ord("\n")
_FEATURE_BITS = np.uint64(36)
_ANCHOR_CHARS = 12
_STRIP_CHARS = 32


def normalise_text(text: bytes) -> bytes:
    """Lowercase each line, strip accents, map digits to 0 and collapse separators to one space.

    Any character other than a letter, mark or digit is a separator. Line breaks are preserved.
    """
    codes = np.frombuffer(
        f"\n{text.decode(errors='replace')}\n".encode("utf-32-le"), "<u4"
    )
    non_ascii = np.flatnonzero(codes > 127)
    unique_codes = arrays.distinct(codes[non_ascii])
    fold_table = np.zeros(unique_codes.max(initial=0) + 1, "<u4")
    fold_table[unique_codes] = [_fold_char(chr(code)) for code in unique_codes]
    folded = fold_table.take(codes[non_ascii])
    # Fold ASCII with a byte lookup table, and keep one byte per character if the rest fits Latin-1.
    dtype, codec = (
        ("u1", "latin-1") if folded.max(initial=0) < 256 else ("<u4", "utf-32-le")
    )
    codes = np.frombuffer(
        codes.astype("u1").tobytes().translate(_ASCII_FOLD_TABLE), "u1"
    ).astype(dtype)
    codes[non_ascii] = folded
    if not folded.all():
        codes = codes[codes != 0]
    codes = codes[1:][(codes[1:] != _SPACE) | (codes[:-1] > _SPACE)]
    codes = codes[:-1][(codes[:-1] != _SPACE) | (codes[1:] != _BREAK)]
    return codes.tobytes().decode(codec).encode()


def compute_fingerprints(lines: list[bytes]) -> np.ndarray:
    """Compute two 64-bit SimHash halves per normalised line by majority vote of its distinct words.

    Ties are broken by rehashing the word with the lowest hash. Every line must contain a word.
    """
    data, bounds = arrays.concat_texts(lines)
    words = arrays.find_words(data)
    line_numbers = np.arange(len(lines), dtype=np.uint64)
    word_line_ids = np.repeat(
        line_numbers, np.diff(np.searchsorted(words.starts, bounds))
    )
    feature_mask = (np.uint64(1) << _FEATURE_BITS) - np.uint64(1)
    entries = arrays.distinct(
        (word_line_ids << _FEATURE_BITS) | (words.hashes & feature_mask)
    )
    features = entries & feature_mask
    bounds = arrays.run_bounds(entries >> _FEATURE_BITS)
    n_features = np.diff(bounds).astype(np.int32)[:, None]
    halves = []
    for seed in np.array([1 << 40, 2 << 40], np.uint64):
        hashes = arrays.mix64(features + seed)
        margin = 2 * _count_bits(hashes, bounds) - n_features
        majority, tied = (
            np.packbits(bits).view(np.uint64) for bits in (margin > 0, margin == 0)
        )
        halves.append(majority | (tied & arrays.mix64(hashes[bounds[:-1]])))
    return np.array(halves)


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the Hamming distances between fingerprints, each given as two 64-bit halves."""
    return np.bitwise_count(a[0] ^ b[0]) + np.bitwise_count(a[1] ^ b[1])


def is_edit_similar(a: str, b: str, min_percent: int) -> bool:
    """Check whether similarity (1 - Levenshtein distance / max length) reaches `min_percent`."""
    limit = max(len(a), len(b)) * (100 - min_percent) // 100
    if abs(len(a) - len(b)) > limit:
        return False
    return (
        _edit_distance_upper_bound(a, b) <= limit or edit_distance(a, b, limit) <= limit
    )


def edit_distance(a: str, b: str, limit: int | None = None) -> int:
    """Return the Levenshtein distance, capped at `limit` + 1, using Myers' bit vectors (1999).

    Columns are processed in strips, each restricted to the band of rows reachable within `limit`
    edits (Ukkonen, 1985). Distances never decrease along the diagonal that ends in the last cell,
    so the loop exits as soon as that diagonal exceeds the limit.
    """
    if len(a) < len(b):
        a, b = b, a
    limit = len(a) if limit is None else limit
    distance = length_diff = len(a) - len(b)
    band_margin = (limit - length_diff) // 2
    strip_width = max(_STRIP_CHARS, limit // 8)
    char_masks: dict[str, int] = {}
    top = bottom = top_distance = v_pos = v_neg = 0
    for start in range(0, len(b), strip_width):
        if distance > limit:
            break
        end, shift = min(start + strip_width, len(b)), max(0, start - band_margin) - top
        top_distance += _vertical_delta(v_pos, v_neg, shift) + end - start
        top = top + shift
        v_pos = v_pos >> shift
        v_neg = v_neg >> shift
        char_masks = {char: bits >> shift for char, bits in char_masks.items() if bits}
        new_chars = a[bottom : end + length_diff + band_margin]
        for row, char in enumerate(new_chars, bottom - top):
            char_masks[char] = char_masks.get(char, 0) | 1 << row
        v_pos |= ((1 << len(new_chars)) - 1) << (bottom - top)
        bottom += len(new_chars)
        band_mask = (1 << (bottom - top)) - 1
        for char in b[start:end]:
            matches = char_masks.get(char, 0)
            d_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches | v_neg
            h_pos = (v_neg | band_mask ^ (d_zero | v_pos)) << 1 | 1
            h_neg = (v_pos & d_zero) << 1
            v_pos = (h_neg | band_mask ^ (d_zero | h_pos)) & band_mask
            v_neg = h_pos & d_zero & band_mask
        distance = top_distance + _vertical_delta(v_pos, v_neg, end + length_diff - top)
    return min(distance, limit + 1)


def _vertical_delta(v_pos: int, v_neg: int, n_rows: int) -> int:
    """Return the net change in distance over the first `n_rows` rows of a column."""
    mask = (1 << n_rows) - 1
    return (v_pos & mask).bit_count() - (v_neg & mask).bit_count()


def _edit_distance_upper_bound(a: str, b: str) -> int:
    """Bound the edit distance by aligning on shared substrings: a fast path for near-duplicates."""
    cost, stack = 0, [(a, b)]
    while stack:
        a, b = stack.pop()
        if a == b:
            continue
        for a_pos in (len(a) // 2, len(a) // 4, 3 * len(a) // 4):
            anchor = a[a_pos : a_pos + _ANCHOR_CHARS]
            search_start = max(0, a_pos - abs(len(a) - len(b)) - len(a) // 16)
            if (
                len(anchor) == _ANCHOR_CHARS
                and (b_pos := b.find(anchor, search_start)) >= 0
            ):
                stack.append((a[:a_pos], b[:b_pos]))
                stack.append((a[a_pos + _ANCHOR_CHARS :], b[b_pos + _ANCHOR_CHARS :]))
                break
        else:
            cost += max(len(a), len(b))
    return cost


def _fold_char(char: str) -> int:
    """Return a character's normalised code point, or 0 for a combining accent."""
    if char == "\n":
        return _BREAK
    if "\u0300" <= char <= "\u036f":
        return 0
    category = unicodedata.category(char)[0]
    if category not in "LM":
        return ord("0") if category == "N" else _SPACE
    base, *rest = unicodedata.normalize("NFD", char)
    only_accents = all("\u0300" <= mark <= "\u036f" for mark in rest)
    return ord((base if only_accents else char).casefold()[0])


_ASCII_FOLD_TABLE = bytes(_fold_char(chr(code)) for code in range(128)).ljust(256)


def _count_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the set bits at each bit position for each run of hashes.

    Eight one-byte counters share a 64-bit sum, so runs are summed in chunks of 255 to avoid overflow.
    """
    n_chunks = (np.diff(bounds) + 254) // 255
    starts = np.repeat(bounds[:-1], n_chunks) + 255 * arrays.concat_ranges(n_chunks)
    lane_mask = np.uint64(0x0101010101010101)
    sums = [
        np.add.reduceat((hashes >> np.uint64(bit)) & lane_mask, starts)
        for bit in range(8)
    ]
    chunk_counts = np.column_stack(sums).view(np.uint8)
    offsets = np.cumsum(n_chunks) - n_chunks
    counts = chunk_counts[offsets].astype(np.int32)
    for run in np.flatnonzero(n_chunks > 1):
        counts[run] = chunk_counts[offsets[run] : offsets[run] + n_chunks[run]].sum(
            axis=0
        )
    return counts
