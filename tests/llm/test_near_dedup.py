"""Tests for near-duplicate clustering, checked against a brute-force pairwise comparison."""

import random

import pytest

from refinery.llm import crowds, near_dedup, queries
from refinery.llm.near_dedup import NearDedupConfig, near_duplicate_groups
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    make_prose,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows


def make_near_duplicate_texts() -> list[str | None]:
    """Build a shuffled corpus of near-duplicate scenarios.

    Includes pairs on both sides of the similarity threshold, a transitive chain, many variants
    of a text whose original is absent, and shared boilerplate.
    """
    chain_words = words(400, "run")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a  B",
        "a b c",
        "É",
        "é",
        "x " * 5,
        "x " * 9,
        "x " * 4,
    ]
    texts += [
        make_prose(size, seed=prefix_len)
        for prefix_len in (78, 79)
        for size in (104, prefix_len)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [replace_words(make_prose(150, "crowd"), 1 + n % 5, n) for n in range(120)]
    texts += [f"{make_prose(40, 'notice')} {make_prose(n % 14, n)}" for n in range(80)]
    texts += [
        make_prose(30_000, "long"),
        replace_words(make_prose(30_000, "long"), 600, 0),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("short_list", [1, 16, 1000])
def test_clusters_match_brute_force(spark, monkeypatch, short_list):
    monkeypatch.setattr(crowds, "BLOCK_VALUES", 1000)
    texts = make_near_duplicate_texts()
    docs = with_clashing_columns(documents(spark, texts))
    clusters = near_duplicate_groups(docs, NearDedupConfig(short_list=short_list))
    assert_same_rows(clusters, plain.near_duplicate_clusters(dict(enumerate(texts))))


def test_large_input_plan_handles_edge_case_ids(spark, as_if_large):
    texts = [replace_words(make_prose(60, n % 2), n % 3, n) for n in range(24)]
    ids = [-(2**63), 2**63 - 1, *range(22)]
    docs = documents(
        spark, [*texts, texts[5], "", texts[0]], [*ids, ids[5], ids[5], None]
    )
    clusters = near_duplicate_groups(docs, NearDedupConfig(short_list=3))
    assert_same_rows(clusters, plain.near_duplicate_clusters(dict(zip(ids, texts))))


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    pair_counts = []
    original_verify = near_dedup._verified
    monkeypatch.setattr(near_dedup, "_verified", count_and_verify)
    texts = [replace_words(make_prose(150, "flood"), n % 9, n) for n in range(900)]
    clusters = near_duplicate_groups(documents(spark, texts))
    assert_same_rows(clusters, plain.near_duplicate_clusters(dict(enumerate(texts))))
    assert sum(pair_counts) < 3 * len(texts)


def test_prefix_index_omits_disjoint_sets_and_boilerplate_only_overlaps(
    spark, monkeypatch
):
    monkeypatch.setattr(crowds, "BLOCK_VALUES", 1)
    sets = [(n, 10, [*range(7), *range(10 * n, 10 * n + 3)]) for n in range(1, 50)]
    sets += [(-n, 1, [-n]) for n in range(1, 5)]
    index = crowds.build_prefix_index(
        spark.createDataFrame(sets, ["node", "size", "values"]), 75
    )
    assert index.isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_sample_data_matches_reference(spark, sample_dir, sample_texts):
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir),
        plain.near_duplicate_clusters(sample_texts),
    )
