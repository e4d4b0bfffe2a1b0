"""Tests for line normalisation and word hashing. All texts are synthetic."""

import tracemalloc

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from refinery.llm import arrays, simhash


@given(st.text(" \n.aZ7éßЙ\u0301\U0001d400", max_size=30))
def test_normalisation_matches_per_character_folding(text):
    folded = "".join(map(chr, filter(None, map(simhash._fold_char, text))))
    lines = [" ".join(line.split()) for line in folded.split("\n")]
    assert simhash.normalise_text(text.encode()).decode() == "\n".join(lines)


def test_latin_text_normalisation_has_bounded_peak_memory():
    text = "Die Straße, on which 12 old houses stand.\n".encode() * 10_000
    tracemalloc.start()
    try:
        simhash.normalise_text(text)
        assert tracemalloc.get_traced_memory()[1] < 9 * len(text)
    finally:
        tracemalloc.stop()


def test_word_hash_is_sum_of_eight_byte_chunk_hashes():
    def hash_word(word: bytes) -> np.uint64:
        starts = range(0, len(word), 8)
        parts = [
            (int.from_bytes(word[pos : pos + 8], "little"), len(word) - pos)
            for pos in starts
        ]
        chunks, remaining_bytes = np.array(parts, np.uint64).T
        return arrays.mix64(arrays.mix64(chunks) + remaining_bytes).sum()

    words = [bytes(range(65, 65 + size)) for size in range(1, 35)]
    assert list(arrays.find_words(arrays.concat_texts(words)[0]).hashes) == list(
        map(hash_word, words)
    )
