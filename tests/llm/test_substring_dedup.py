"""Tests for substring deduplication, checked against a brute-force sliding-window count."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from refinery.llm import queries
from refinery.llm.bucket_pointers import find_repeated_suffixes
from refinery.llm.substring_dedup import remove_repeated_strings
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    make_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_dicts


def assert_matches_reference(docs, texts, min_bytes, **options):
    rows = collect_dicts(remove_repeated_strings(docs, min_bytes, **options))
    actual = [
        (r["doc_id"], [tuple(s.values()) for s in r["removed"]], r["kept"])
        for r in rows
    ]
    assert sorted(actual) == plain.remove_duplicate_substrings(
        dict(enumerate(texts)), min_bytes
    )


@given(
    period=st.text("ab\0", max_size=30),
    times=st.integers(1, 12),
    tail=st.text("ab", max_size=30),
    depth=st.integers(1, 99),
)
def test_repeated_suffixes_match_brute_force(period, times, tail, depth):
    data = (period * times + tail + period).encode()
    counts = Counter(prefixes := [data[pos : pos + depth] for pos in range(len(data))])
    suffix_lengths = len(data) - np.arange(len(data))
    is_repeated = find_repeated_suffixes(
        np.frombuffer(data, np.uint8), suffix_lengths, depth
    )
    assert is_repeated.tolist() == [counts[prefix] > 1 for prefix in prefixes]


def test_boundary_cases_match_reference(spark):
    digits = "".join(random.Random(0).choices("0123456789", k=800))
    shared = digits[:200]
    too_short = digits[200:399]
    split_text = digits[400:600]
    texts = [
        *EDGE_CASE_TEXTS,
        f"é{shared}é",
        f"ũ{shared}è",
        f"a{too_short}a",
        f"b{too_short}b",
    ]
    texts += [split_text[:100], split_text[100:], split_text, "x" * 200, "y" * 201]
    texts += ["ab" * 100 + "a", "cd" * 101]
    texts += [
        make_prose(20_000, 0),
        replace_words(make_prose(20_000, 0), 400, 0),
        "z" * 70_000,
        *[make_prose(99, 1)] * 3,
    ]
    docs = documents(
        spark, [*texts, "x" * 200, split_text], [*range(len(texts)), 13, None]
    )
    assert_matches_reference(with_clashing_columns(docs), texts, 200)


@pytest.mark.parametrize("min_bytes, bucket_bytes", [(200, 1000), (12, 40), (1, 1)])
def test_repartitions_oversized_buckets_without_losing_matches(
    spark, min_bytes, bucket_bytes
):
    rng = random.Random(min_bytes)
    texts = [replace_words(make_prose(120, "crowd"), n % 5, n) for n in range(60)]
    texts += [
        f"{make_prose(n, n)} {make_prose(25, 'notice')} {make_prose(40, n % 7)}"
        for n in range(60)
    ]
    texts += ["".join(rng.choices("ab", k=40)) for _ in range(30)]
    assert_matches_reference(
        documents(spark, texts), texts, min_bytes, bucket_bytes=bucket_bytes
    )


def test_large_input_plan_matches_reference(spark, as_if_large):
    texts = [replace_words(make_prose(120, "crowd"), n % 3, n) for n in range(40)]
    assert_matches_reference(documents(spark, texts), texts, 200)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(documents(spark, [])).isEmpty()


def test_sample_data_matches_reference(spark, sample_dir, sample_texts):
    n_bytes = {doc: len(text.encode()) for doc, text in sample_texts.items()}
    expected = [
        (
            doc,
            n_bytes[doc],
            n_bytes[doc] - len(remaining),
            len(spans),
            plain.sha256(remaining),
        )
        for doc, spans, remaining in plain.remove_duplicate_substrings(
            sample_texts, 200
        )
    ]
    assert_same_rows(queries.repeated_strings(spark, sample_dir), expected)
