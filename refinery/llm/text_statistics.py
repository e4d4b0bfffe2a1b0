"""Text statistics computed with native Spark expressions, without Python UDFs or a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from refinery.llm.documents import bind_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 8


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the counts below for each row of `docs`. Null text is treated as empty.

    n_words, n_distinct_words: runs of characters delimited by ASCII whitespace.
    word_chars: code points in words.
    n_symbols, n_capitals: characters in `#*$%&|<>` and in A-Z, respectively.
    n_lines, n_dup_lines: non-blank lines, and those that duplicate an earlier line.
    n_repeat_words: words covered by an 8-gram that occurs more than once in the text.
    """
    text = coalesce("text", lit(""))
    words = col("words")
    lines = col("lines")
    tokenized = docs.select(
        "doc_id",
        "text",
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": bind_once(words, _count_repeated_words),
        "n_distinct_words": size(array_distinct(words)),
        "n_capitals": regexp_count(text, lit("[A-Z]")),
        "n_lines": size(lines),
    }
    return tokenized.select(
        "doc_id", *[n.cast("long").alias(name) for name, n in counts.items()]
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Skips the sort if all hashes differ, as in most texts."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def to_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def find_repeats(ordered: Column) -> Column:
        def is_duplicate(ngram: Column, idx: Column) -> Column:
            return ngram.text.isin(
                get(ordered, idx - 1).text, get(ordered, idx + 1).text
            )

        return sort_array(F.filter(ordered, is_duplicate).start)

    def count_covered_words(repeat_starts: Column) -> Column:
        def count_new(start: Column, idx: Column) -> Column:
            return least(lit(REPEAT_WINDOW), start - get(repeat_starts, idx - 1))

        return aggregate(
            transform(repeat_starts, count_new), lit(0), lambda acc, n: acc + n
        )

    n_ngrams = size(words) - REPEAT_WINDOW + 1
    starts = sequence(lit(0), n_ngrams - 1)
    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    ngrams = transform(starts, to_ngram_struct)
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            bind_once(bind_once(sort_array(ngrams), find_repeats), count_covered_words)
        )
    )
