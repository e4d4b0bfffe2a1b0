"""Extract main text from HTML using shallow features (Kohlschütter, Fankhauser and Nejdl, 2010).

Each page is parsed into a flat list of blocks. A decision tree classifies each block using the word
count and link density of the block and its two neighbours, plus its enclosing markup. Only parsing
runs in Python; the features and the tree are Spark expressions, and no shuffle is needed.
"""

from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    exists,
    get,
    lit,
    posexplode,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from refinery.llm.decision_tree import Tree, fit_tree, predict_tree
from refinery.llm.documents import bind_once
from refinery.llm.html_blocks import BLOCK_TYPE, split_blocks

# In a labelled page, every block of the main text starts with this character.
MAIN_TEXT_MARKER = "¶"


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Replace `html` with `text`: the blocks classified as main text, separated by blank lines.

    Null pages, empty pages and pages with no main text produce an empty string. Rows are processed
    independently, without deduplication. Other columns are preserved, and an existing `text`
    column is overwritten. Empty input returns an empty DataFrame.
    """

    def build_main_text(blocks: Column) -> Column:
        def filter_main_blocks(has_article: Column) -> Column:
            return F.filter(
                blocks,
                lambda _, i: predict_tree(
                    tree, _block_features(blocks, i, has_article)
                ),
            )

        return array_join(
            bind_once(_has_article_markup(blocks), filter_main_blocks)["text"], "\n\n"
        )

    return pages.withColumn(
        "text", bind_once(_parse_blocks(col("html")), build_main_text)
    ).drop("html")


def fit_block_tree(
    labelled: DataFrame,
    max_blocks: int = 100_000,
    max_depth: int = 6,
    min_leaf: int = 3,
) -> Tree:
    """Fit a tree on `extract_labelled_blocks` output, sampling up to `max_blocks` rows by hash."""
    feature_names = [name for name in labelled.columns if name != "main"]
    examples = labelled.select(*feature_names, col("main").cast("double")).dropna()
    rows = examples.orderBy(xxhash64(*examples.columns)).limit(max_blocks).collect()
    matrix = np.array(rows, float).reshape(-1, len(feature_names) + 1)
    return fit_tree(matrix[:, :-1], matrix[:, -1], feature_names, max_depth, min_leaf)


def extract_labelled_blocks(pages: DataFrame) -> DataFrame:
    """Return one row per block of labelled `html`, with its features and the `main` label."""
    blocks = col("blocks")
    exploded = pages.select(_parse_blocks(col("html")).alias("blocks")).select(
        "blocks",
        _has_article_markup(blocks).alias("marked"),
        posexplode(blocks).alias("n", "block"),
    )
    features = _block_features(blocks, col("n"), col("marked"))
    label = col("block.text").startswith(MAIN_TEXT_MARKER).alias("main")
    return exploded.select(
        *[value.alias(name) for name, value in features.items()], label
    )


def load_sample_pages(spark: SparkSession) -> DataFrame:
    """Load the bundled sample of synthetic, hand-labelled pages covering common layouts."""
    labelled_html = (
        files(__package__).joinpath("labelled_pages.html").read_text("utf-8")
    )
    _, *pages = labelled_html.split("<html>")
    return spark.createDataFrame(pa.table({"html": pages})).coalesce(1)


def _parse_blocks(html: Column) -> Column:
    spark_type = DataType.fromDDL(f"array<{BLOCK_TYPE}>")
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def parse_pages(pages: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for start in range(0, len(pages), 100):
            batch = pages[start : start + 100].fill_null("").to_pylist()
            chunks.append(pa.array(list(map(split_blocks, batch)), arrow_type))
        return pa.concat_arrays(chunks)

    return parse_pages(html)


def _has_article_markup(blocks: Column) -> Column:
    return exists(blocks, lambda block: block.article & ~block.furniture)


def _block_features(
    blocks: Column, index: Column, has_article: Column
) -> dict[str, Column]:
    block, prev_block, next_block = (
        get(blocks, index + offset) for offset in (0, -1, 1)
    )
    features = {
        "in_furniture": block.furniture,
        "in_article": block.article,
        "outside_article": has_article & ~block.article,
        "link_density": block.link_density,
        "words": block.words,
        "heading": block.heading,
        "previous_link_density": prev_block.link_density,
        "previous_words": prev_block.words,
        "next_link_density": next_block.link_density,
        "next_words": next_block.words,
    }
    return {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in features.items()
    }
