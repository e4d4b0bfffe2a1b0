"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, pmod, xxhash64

from refinery.llm import queries
from refinery.llm.decision_tree import Split, fit_tree, predict_tree
from refinery.llm.html_blocks import split_blocks
from refinery.llm.html_extraction import (
    extract_main_text,
    fit_block_tree,
    extract_labelled_blocks,
    load_sample_pages,
)
from tests.llm.corpus import make_prose, with_clashing_columns
from tests.support import assert_same_rows, collect_dicts, read_rows

FIRST, SECOND, OTHER = (make_prose(40, seed) for seed in range(3))
MENU = "<ul>" + "<li><a href='/'>Section</a>" * 5 + "</ul>"
STORY = f"<h1>A title</h1><p>{FIRST}<p>So it goes.<p>{SECOND}"
LAYOUTS = [
    f"<header>{OTHER}</header><nav>{MENU}</nav><article>{STORY}</article><footer>{OTHER}</footer>",
    f"<div class='cookie-bar'>{OTHER}</div><div id='main-content'>{STORY}"
    f"<div class='comments'><p>{OTHER}<p>{OTHER}",
    f"<main><form><p>{OTHER}</form>{STORY}<aside>{OTHER}</aside><p class='adSlot'>Buy</main>",
    f"<div>{MENU}</div><div>{STORY}</div><div>{MENU}</div><div>Copyright</div>",
    f"<div class='layout with-sidebar'><p>{OTHER}</p><article>{STORY}</article><p>{OTHER}</div>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(extract_labelled_blocks(load_sample_pages(spark)))


def extract_texts(spark, tree, pages):
    df = spark.createDataFrame(
        [(page, "old") for page in pages], "html string, text string"
    )
    return [
        row["text"]
        for row in collect_dicts(extract_main_text(with_clashing_columns(df), tree))
    ]


@pytest.mark.parametrize(
    "page, texts",
    [
        (
            "<p> a \n<b>b</b>c&nbsp;&amp;&#x41;&lt;p&gt;<br>d<br> <br>e",
            ["a bc &A<p> d", "e"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        ("<p><b>a<br><p>b</div></span>c<LI>d", ["a", "b", "c", "d"]),
        (
            "a<i hidden>b</i><div style='display: none'><p>c</div><svg><g/>d</svg>e",
            ["a", "e"],
        ),
        ("1 < 2 <a title='>'>x", ["1 < 2 x"]),
        (
            "a<![foo[ b ]]><![ c><![CDATA[d]]><!--[if IE]>e<![endif]--><![if x]>f<![endif]>",
            ["af"],
        ),
        ("a &amp", ["a &"]),
    ],
)
def test_blocks_contain_visible_text(page, texts):
    assert [block.text for block in split_blocks(page)] == texts


def test_decodes_very_long_numeric_character_references():
    page = f"<p title='&#{'9' * 5000};'>&#{'0' * 5000}65; &#{'9' * 5000};"
    assert [block.text for block in split_blocks(page)] == ["A \ufffd"]


@pytest.mark.parametrize("times", [1, 50_001])
@pytest.mark.parametrize(
    "cut_off", ["<a ", "<a b='", '<a b="', "</a ", "<!-- >", "<![ ", "<? "]
)
def test_ignores_truncated_markup(cut_off, times):
    assert [block.text for block in split_blocks("<p>kept" + cut_off * times)] == [
        "kept"
    ]


def test_link_density_is_fraction_of_linked_characters():
    [block] = split_blocks("<p>abc <a href='/'>d</a></p>")
    assert (block.words, block.link_density) == (2, 0.25)


def test_extracts_main_text_from_unseen_layouts(spark, tree):
    expected = "\n\n".join(["A title", FIRST, "So it goes.", SECOND])
    assert extract_texts(spark, tree, LAYOUTS) == [expected] * len(LAYOUTS)


def test_handles_edge_case_pages(spark, tree):
    large_page = "<article>" + "<div>" * 20_000 + f"<p>{FIRST}" * 5000
    pages = [None, "", "</p><b>", MENU, MENU, "<<<>", large_page]
    assert extract_texts(spark, tree, pages) == [""] * 5 + [
        "<<<>",
        "\n\n".join([FIRST] * 5000),
    ]
    assert extract_texts(spark, tree, []) == []


def test_tree_is_accurate_on_held_out_blocks(spark):
    blocks = extract_labelled_blocks(load_sample_pages(spark))
    held_out = pmod(xxhash64(*blocks.columns), 4) == 0
    prediction = predict_tree(fit_block_tree(blocks.filter(~held_out)), blocks)
    is_correct = (prediction == col("main")).cast("int")
    assert blocks.filter(held_out).agg(avg(is_correct)).first()[0] > 0.9


def test_tree_splits_at_class_boundaries():
    features = np.array([[a, b] for a in range(4) for b in range(4)], float)
    labels = (features[:, 0] > 1) & (features[:, 1] > 0)
    expected = Split("a", 1.5, False, Split("b", 0.5, False, True))
    assert fit_tree(features, labels, "ab", 5, 1) == expected
    assert fit_tree(features[:0], labels[:0], "ab", 5, 1) is True


def test_extracts_exact_article_text_from_sample_data(spark, sample_dir):
    expected = []
    for page in read_rows(sample_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.main_texts(spark, sample_dir), expected)
