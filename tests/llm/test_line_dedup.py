"""Tests for fuzzy line deduplication, checked against a brute-force pairwise comparison."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from refinery.llm import arrays, hamming, line_dedup, simhash
from refinery.llm.line_dedup import LineSimilarity, dedup_lines
from refinery.session import TASK_ROWS, settings
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    make_prose,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, collect_tuples


def expected_deduplicated_rows(
    texts: list[str | None], rule: LineSimilarity
) -> list[tuple]:
    def normalise(line: str) -> str:
        return simhash.normalise_text(line.encode()).decode()

    first_seen = {}
    for doc, text in enumerate(texts):
        for line_number, line in enumerate((text or "").split("\n")):
            first_seen.setdefault(normalise(line), (doc, line_number))
    lines = {position: line for line, position in first_seen.items() if line}
    hash_halves = simhash.compute_fingerprints(
        [line.encode() for line in lines.values()]
    ).T.tolist()
    fingerprints = dict(zip(lines, hash_halves))

    def is_near_duplicate(a: tuple, b: tuple) -> bool:
        hamming_dist = sum(
            (x ^ y).bit_count() for x, y in zip(fingerprints[a], fingerprints[b])
        )
        if hamming_dist > rule.max_bits_apart:
            return False
        max_len = max(len(lines[a]), len(lines[b]))
        return (
            100 * (max_len - simhash.edit_distance(lines[a], lines[b]))
            >= rule.percent * max_len
        )

    roots = set(plain.connected_components(list(lines), is_near_duplicate).values())
    rows = []
    for doc, text in enumerate(texts):
        doc_lines = (text or "").split("\n")
        retained = [
            line
            for n, line in enumerate(doc_lines)
            if not normalise(line) or (doc, n) in roots
        ]
        rows.append((doc, text and "\n".join(retained), len(doc_lines) - len(retained)))
    return rows


def test_keeps_first_line_of_each_cluster(spark, either_size):
    line = make_prose(300, 0)
    texts = [f"Posted on 2024-01-02.\n\n{line}\n---", f"---\n{line}x\n\nown\nown"]
    texts += ["POSTÉD  on 1999/12/31", None, "", texts[1], "x"]
    docs = with_clashing_columns(documents(spark, texts, [*range(5), 1, None]))
    result = dedup_lines(docs)
    assert result.columns == [*docs.columns, "n_lines_removed"]
    expected = [
        (0, texts[0], 0),
        (1, "---\n\nown", 2),
        (2, "", 1),
        (3, None, 0),
        (4, "", 0),
    ]
    assert_same_rows(result.select("doc_id", "text", "n_lines_removed"), expected)


@pytest.mark.parametrize(
    "rule, tile_lines", [(LineSimilarity(), 2000), (LineSimilarity(8), 5)]
)
def test_clusters_match_brute_force(spark, rule, tile_lines):
    # Reversed lines share the originals' fingerprints but fail the edit similarity check.
    variants = [replace_words(make_prose(50, "crowd"), n % 4, n) for n in range(90)]
    variants += [" ".join(reversed(line.split())) for line in variants[:20]]
    texts = [
        f"{line}\n{make_prose(n % 5, n % 30)}\n{make_prose(12, n)}"
        for n, line in enumerate(variants)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    result = dedup_lines(documents(spark, texts), rule, tile_lines)
    assert_same_rows(result, expected_deduplicated_rows(texts, rule))


def test_removes_most_near_duplicates_without_false_positives(spark):
    lines = [make_prose(100, n) for n in range(200)]
    texts = [
        "\n".join(lines),
        "\n".join(replace_words(line, 1, n) for n, line in enumerate(lines)),
    ]
    removed_counts = dict(
        collect_tuples(dedup_lines(documents(spark, texts)).drop("text"))
    )
    assert removed_counts[0] == 0 and removed_counts[1] > 140


@pytest.mark.parametrize("size, task_rows", [(10, 100_000), (20, 100_000), (40, 8)])
def test_removes_short_near_duplicates_within_hamming_radius(spark, size, task_rows):
    lines = [make_prose(size, n) for n in range(200)]
    variants = [replace_words(line, 1, n) for n, line in enumerate(lines)]
    texts = ["\n".join(lines), "\n".join(variants)]
    with settings(spark, {TASK_ROWS: task_rows}):
        result = sorted(collect_tuples(dedup_lines(documents(spark, texts))))
    assert result == expected_deduplicated_rows(texts, LineSimilarity())
    pairs = zip(
        *(simhash.normalise_text(text.encode()).decode().split("\n") for text in texts)
    )
    n_similar = sum(
        5 * simhash.edit_distance(a, b) <= max(len(a), len(b)) for a, b in pairs
    )
    assert result[1][2] >= (0.85 if size == 10 else 0.99) * n_similar


@pytest.mark.parametrize("radius, blocks", [(24, 3), (24, 5), (24, 8), (0, 3), (40, 3)])
def test_covering_masks_guarantee_collision_within_radius(radius, blocks):
    bits = (
        np.random.default_rng(0).random((2000, simhash.BITS)).argsort(axis=1) < radius
    )
    differences = np.packbits(bits, axis=1).view(np.uint64)
    masked = differences[:, None] & hamming.covering_masks(radius, blocks)
    assert (masked == 0).all(axis=2).any(axis=1).all()


def test_dense_fingerprint_clusters_match_brute_force():
    bits = (
        np.random.default_rng(0).random((600, simhash.BITS))
        < np.linspace(0.3, 0, 600)[:, None]
    )
    fingerprints = np.packbits(bits, axis=1).view(np.uint64).T
    adjacency = simhash.hamming_distance(fingerprints[:, :, None], fingerprints) <= 24
    clusters = hamming.cluster_fingerprints(
        fingerprints, hamming.covering_masks(24, 3), 24
    )
    assert dict(enumerate(clusters)) == plain.connected_components(
        [*range(600)], lambda a, b: adjacency[a, b]
    )


@pytest.mark.parametrize(
    "length, most_seats", [("pow(1.01, id + 300)", 3), ("id % 2 + 4", 19)]
)
def test_similar_lengths_share_a_partition_with_low_replication_and_skew(
    spark, length, most_seats
):
    lines = spark.range(400).selectExpr(
        "id AS doc_id", "0 AS line", f"int({length}) AS length"
    )
    assigned, n_partitions = line_dedup._assign_search_partitions(lines, 20, 80)
    doc_ids, partition_ids, sizes = np.array(
        collect_tuples(assigned.select("doc_id", "meeting", "length"))
    ).T
    membership = np.zeros((400, n_partitions), bool)
    lengths = np.zeros(400)
    membership[doc_ids, partition_ids], lengths[doc_ids] = True, sizes
    similar_length = 5 * np.minimum.outer(lengths, lengths) >= 4 * np.maximum.outer(
        lengths, lengths
    )
    assert (membership @ membership.T)[similar_length].all()
    assert len(doc_ids) <= 400 * most_seats and membership.sum(axis=0).max() <= 42


@pytest.mark.parametrize("task_rows", [100_000, 1])
def test_finds_near_duplicates_at_minimum_length_ratio(spark, task_rows):
    def make_line(n: int, repeats: int) -> str:
        word = chr(0x4E00 + n)
        return " ".join([word * 2, *[word] * (repeats - 1)])

    texts = [
        "\n".join(make_line(n, scale * n) for n in range(1, 81)) for scale in (5, 4, 3)
    ]
    with settings(spark, {TASK_ROWS: task_rows}):
        result = dedup_lines(documents(spark, texts))
    assert_same_rows(result, [(0, texts[0], 0), (1, "", 80), (2, texts[2], 0)])


def test_handles_long_lines_and_large_line_counts(spark):
    long_line = make_prose(100_000, 0)
    reversed_line = " ".join(reversed(long_line.split()))
    result = dedup_lines(
        documents(
            spark,
            [
                long_line,
                replace_words(long_line, 20, 0),
                "same\n" * 100_000,
                reversed_line,
            ],
        )
    )
    assert_same_rows(
        result,
        [(0, long_line, 0), (1, "", 1), (2, "same\n", 99_999), (3, reversed_line, 0)],
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_normalisation_preserves_newlines_and_non_latin_scripts():
    text = " Ça, c'est 42 étés! \n\n***\n한국 Йод\r"
    assert (
        simhash.normalise_text(text.encode()).decode()
        == "ca c est 00 etes\n\n\n한국 иод"
    )


@pytest.mark.parametrize("size", [1, 3, 255, 257, 901])
def test_fingerprint_is_bitwise_majority_of_word_fingerprints(size):
    line = " ".join(f"{word}{n}" for n, word in enumerate(words(size, 0))).encode()
    word_bits = np.unpackbits(
        simhash.compute_fingerprints(line.split()).T.copy().view(np.uint8), axis=1
    )
    line_bits = np.unpackbits(simhash.compute_fingerprints([line]).view(np.uint8))
    assert (line_bits == (2 * word_bits.sum(axis=0) > size)).all()
    assert len(arrays.find_words(np.frombuffer(line, np.uint8)).hashes) == size


@given(
    a=st.text("ab", max_size=70),
    insert=st.text("abc", max_size=9),
    place=st.integers(0, 70),
    percent=st.integers(0, 100),
)
def test_edit_similarity_is_exact(a, insert, place, percent):
    b = a[:place] + insert + a[place + 5 :]
    distance = plain.levenshtein(a, b)
    max_len = max(len(a), len(b))
    assert simhash.edit_distance(a, b) == distance
    assert simhash.is_edit_similar(a, b, percent) == (
        100 * (max_len - distance) >= percent * max_len
    )


@pytest.mark.parametrize("shift", [0, 1, 9, 33, 70])
@pytest.mark.parametrize("length", [0, 100, 150])
def test_bounded_edit_distance_is_exact_up_to_limit(shift, length):
    a = make_prose(80, 0)[:150]
    b = replace_words(make_prose(80, 0), 3, 0)[shift : shift + length]
    distance = plain.levenshtein(a, b)
    for limit in range(152):
        assert simhash.edit_distance(a, b, limit) == min(distance, limit + 1)
        assert simhash.edit_distance(b, a, limit) == min(distance, limit + 1)


def test_long_line_is_similar_to_shifted_copy():
    text = make_prose(30_000, 0)
    line = text[:100_000]
    shifted = text[8_000:108_000]
    assert simhash.is_edit_similar(line, shifted, 80) and simhash.is_edit_similar(
        shifted, line, 80
    )
    assert not simhash.is_edit_similar(line, shifted, 85)
