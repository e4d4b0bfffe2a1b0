"""Tests for the helpers shared by all operators."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from refinery.llm import arrays
from refinery.llm.documents import (
    merge_spans,
    deduplicate_by_id,
    with_labels,
    exclude_ids,
)
from tests.llm.corpus import documents, make_label_table, with_clashing_columns
from tests.support import assert_same_rows


def test_deduplicate_by_id_keeps_max_text_and_drops_null_ids(spark):
    texts = ["a", "b", None, "b", None, None, "c", "d"]
    ids = [1, 1, 1, 1, 2, 2, None, 3]
    docs = with_clashing_columns(documents(spark, texts, ids))
    deduplicated = deduplicate_by_id(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"), [(1, "b"), (2, None), (3, "d")]
    )


def test_exclude_ids_drops_only_matching_rows(spark, either_size):
    docs = documents(spark, "abcd", [1, 2, 2, None]).selectExpr(
        "int(doc_id) AS doc_id", "text"
    )
    docs = with_clashing_columns(docs)
    remaining = exclude_ids(docs, documents(spark, "x", [2]))
    assert_same_rows(remaining.select("text", "_probe"), [("a", "mine"), ("d", "mine")])


def test_conflicting_labels_resolve_to_minimum(spark, either_size):
    labels = make_label_table(
        spark, [(0, 1), (0, 0), (1, 1), (1, None), (2, None), (3, 7), (None, 0)]
    )
    labelled = with_labels(documents(spark, "abcd"), labels)
    assert_same_rows(labelled.select("text", "label"), [("a", 0), ("b", 1)])


def test_merges_nested_and_adjacent_spans(spark):
    spans = [
        (1, 0, 9),
        (1, 2, 3),
        (1, 5, 10),
        (1, 10, 12),
        (1, 13, 14),
        (1, 13, 14),
        (2, 1, 2),
    ]
    merged = merge_spans(
        spark.createDataFrame(spans, "doc_id long, start long, end long")
    )
    expected = [(1, 0, 12), (1, 13, 14), (2, 1, 2)]
    assert_same_rows(merged.selectExpr("doc_id", "inline(spans)"), expected)


@given(st.lists(st.text("ab\0 \t\n", max_size=40), max_size=5))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = " ".join(texts).encode().split()
    data, _ = arrays.concat_texts([text.encode() for text in texts])
    hashes = arrays.find_words(data).hashes
    assert len(hashes) == len(words)
    assert len(set(zip(words, hashes))) == len(set(words)) == len(np.unique(hashes))
