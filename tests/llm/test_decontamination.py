"""Tests for benchmark contamination detection, checked against a brute-force n-gram scan."""

import pytest

from refinery.llm import queries
from refinery.llm.decontamination import (
    find_contamination,
    find_phrase_matches,
    build_inverted_index,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    make_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_query_plan, read_rows

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "items", "contaminated")


def benchmark(spark, items):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def test_contamination_matches_brute_force(spark):
    question = make_prose(30, "question")
    short_item = make_prose(13, "short")
    items = [
        (9, question),
        (10, question.upper()),
        (10, question),
        (2, short_item),
        (3, "Word"),
    ]
    items += [
        (4, "no no"),
        (5, "É x y"),
        (6, None),
        (7, " ?! "),
        (None, "nobody's item"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        question.replace(" ", ",\n"),
        replace_words(question, 1, 0),
        "no no no, yes no",
    ]
    texts += [f"{make_prose(n, 0)} {short_item}" for n in (247, 248)]
    texts += ["É X_Y é x y", "Nobody's item", short_item.rpartition(" ")[0]]
    texts.append("no " * 50_000 + question)
    docs = documents(spark, [*texts, "", question], [*range(len(texts)), 4, None])
    report = find_contamination(with_clashing_columns(docs), benchmark(spark, items))
    assert_same_rows(
        report.select(*RESULT_COLUMNS),
        plain.contamination(dict(enumerate(texts)), items),
    )


def test_proximity_matches_allow_inserted_and_swapped_words(spark, either_size):
    texts = [
        "a b c d",
        "a b x c d",
        "a c b d",
        "a b x x x c d",
        "a b c",
        "b c d b c d d",
    ]
    phrases = spark.createDataFrame(
        [(1, list("abcd")), (2, ["a", "z"])], ["phrase", "terms"]
    )
    matches = find_phrase_matches(
        build_inverted_index(documents(spark, texts)), phrases, slop=2
    )
    assert_same_rows(matches, [(0, 1, 0, 4, 0), (1, 1, 0, 4, 1), (2, 1, 0, 4, 1)])


def test_builds_index_without_python_udfs_or_shuffle(spark, capsys):
    plan = get_query_plan(build_inverted_index(documents(spark, ["a"])), capsys)
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_tokenises_on_every_separator_without_regexp_extract_all(spark, capsys):
    texts = [
        f"{char}Ab{char}{char}ÉZ{char}éÉ{char}" for char in map(chr, range(300))
    ] + EDGE_CASE_TEXTS
    index = build_inverted_index(documents(spark, texts).repartition(2))
    assert "regexp_extract_all" not in get_query_plan(index, capsys)
    doc_terms = [
        list(enumerate(map(bytes.decode, plain.terms(text)))) for text in texts
    ]
    expected = [
        (doc, *term)
        for doc, terms in enumerate(doc_terms)
        for term in terms or [(None, None)]
    ]
    assert_same_rows(index, expected)


@pytest.mark.parametrize("texts, items", [([], [(1, "a")]), (["a"], [])])
def test_empty_tables(spark, texts, items):
    report = find_contamination(documents(spark, texts), benchmark(spark, items))
    assert_same_rows(
        report.select(*RESULT_COLUMNS), [(0, 1, 0, [], False)] * len(texts)
    )


def test_sample_data_matches_reference(spark, sample_dir, sample_texts):
    items = [
        (row["item_id"], row["text"]) for row in read_rows(sample_dir, "benchmark")
    ]
    expected = [
        (*counts, len(item_ids), plain.sha256(",".join(item_ids)), contaminated)
        for *counts, item_ids, contaminated in plain.contamination(sample_texts, items)
    ]
    report = queries.benchmark_contamination(spark, sample_dir)
    assert_same_rows(report.drop("n_near_items"), expected)
