"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ña ßé".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "word",
    "É é İ   \U0001f3ac \x00 \x1c x",
]

# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "key doc node size score kept label position term start _probe _found _salt".split()
)


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_prose(n_words: int, seed: object) -> str:
    return " ".join(words(n_words, seed))


def replace_words(text: str, count: int, seed: object) -> str:
    """Return the text with `count` randomly chosen words replaced."""
    tokens = text.split(" ")
    indices = random.Random(str(seed)).sample(range(len(tokens)), count)
    for index, word in zip(indices, words(count, seed)):
        tokens[index] = word
    return " ".join(tokens)


def make_junk_text(kind: int, n_words: int, seed: object) -> str:
    """Generate low-quality text: symbol-heavy, all caps, menu-like or one repeated word."""
    tokens = words(n_words, seed)
    return [
        "### ".join(tokens),
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        " ".join(tokens[:1] * n_words),
    ][kind % 4]


def documents(
    spark, texts: Iterable[str | None], ids: Iterable[int | None] | None = None
):
    texts = list(texts)
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    return spark.createDataFrame(table).coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("mine")))


def make_labelled_corpus(count: int = 400) -> tuple[list[str], list[int]]:
    """Return prose and junk texts of varying lengths, along with their quality labels."""
    labels = [int(index % 3 > 0) for index in range(count)]
    sizes = enumerate(25 + index * 7 % 200 for index in range(count))
    texts = [
        make_prose(size, n) if labels[n] else make_junk_text(n, size, n)
        for n, size in sizes
    ]
    return texts, labels


def make_label_table(spark, rows: Iterable[tuple]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)
