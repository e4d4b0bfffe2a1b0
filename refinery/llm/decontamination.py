"""Find benchmark passages in training text using a positional inverted index.

The index is a materialized table of postings, partitioned like the documents, so building it needs
no shuffle and never groups a term's postings into one partition. Phrase search starts from the
rarest term: its postings give candidate start positions, which are intersected with the postings of
the remaining terms, adjusted by their offsets.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
)

from refinery.llm.documents import total_span_length, merge_spans, deduplicate_by_id
from refinery.operators.bloom import bloom_semi_join
from refinery.operators.lookup import lookup, matching
from refinery.sources.scratch import MaterializedFrame, stage, stage_with_cleanup

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# A term is a run of ASCII letters, digits and non-ASCII characters. Separators are listed
# individually because Java matches those with one table lookup but tests ranges sequentially.
_SEPARATOR_PATTERN = (
    "[" + "".join(rf"\x{n:02X}" for n in range(128) if not chr(n).isalnum()) + "]+"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
    slop: int = 2,
) -> DataFrame:
    """Measure each document's overlap with the n-gram windows of `benchmark` (item_id, text).

    n_words, n_hit: the total term count, and the number of terms covered by exact window matches.
    spans: the positions of the matched terms, as half-open ranges.
    items, near_items: the sorted string ids of the items that match exactly, or within `slop`.
    contaminated: whether at least one term, and at least `threshold_percent` of all terms, matched.

    Null text has no terms, in both documents and items. Duplicate items count once, and an item
    with a null id can match but is not listed. `deduplicate_by_id` handles null and duplicate
    document ids. Other columns are ignored. With an empty benchmark, no document is contaminated.
    """

    def build_report() -> DataFrame:
        index = stage(
            build_inverted_index(deduplicate_by_id(docs.select("doc_id", "text")))
        ).rows
        windows = stage(benchmark_windows(benchmark, window_words)).rows
        phrases = windows.select("phrase", "terms").dropDuplicates(["phrase"])
        matches = stage(find_phrase_matches(index, phrases, slop)).rows

        is_exact = col("shift") == 0
        matched_phrases = matches.select("doc_id", "phrase", "shift")
        items = matching(
            matched_phrases, windows.select("phrase", "item").distinct(), "phrase"
        )
        items = items.groupBy("doc_id").agg(
            sort_array(collect_set(when(is_exact, col("item")))).alias("items"),
            sort_array(collect_set("item")).alias("near_items"),
        )
        doc_matches = items.join(
            merge_spans(matches.filter(is_exact)), "doc_id", "left"
        )
        word_counts = index.groupBy("doc_id").agg(count("position").alias("n_words"))
        array_columns = {
            name: coalesce(name, array()) for name in ("items", "near_items", "spans")
        }
        n_hit = col("n_hit")
        return (
            word_counts.join(doc_matches, "doc_id", "left")
            .withColumns(array_columns)
            .withColumn("n_hit", total_span_length(col("spans")))
            .withColumn(
                "contaminated",
                (n_hit > 0) & (100 * n_hit >= threshold_percent * col("n_words")),
            )
        )

    return stage_with_cleanup(docs.sparkSession, build_report).rows


def build_inverted_index(docs: DataFrame) -> DataFrame:
    """Build the index (doc_id, position, term), which can be stored and reused across benchmarks.

    A document with no terms gets one row with a null position and term, so it is still indexed.
    """
    tokens = docs.select(
        "doc_id", posexplode_outer(_split_words()).alias("position", "word")
    )
    return tokens.select("doc_id", "position", _ascii_lower(col("word")).alias("term"))


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return every sliding window of `terms` in each `item`, with its digest as `phrase`.

    An item shorter than `window_words` produces a single window.
    """
    items = benchmark.select(
        col("item_id").cast("string").alias("item"),
        transform(_split_words(), _ascii_lower).alias("all"),
    )
    starts = sequence(lit(1), greatest(size("all") - window_words + 1, lit(1)))
    return (
        items.filter(size("all") > 0)
        .select("item", "all", explode(starts).alias("start"))
        .select("item", F.slice("all", col("start"), window_words).alias("terms"))
        .withColumn("phrase", unhex(md5(array_join("terms", " "))))
    )


def find_phrase_matches(
    index: DataFrame, phrases: DataFrame, slop: int = 0
) -> DataFrame:
    """Find matches (doc_id, phrase, start, end, shift) of the distinct `phrases` (phrase, terms).

    Each occurrence of a phrase's rarest term determines the expected position of the other terms.
    The phrase matches if every term occurs within `slop` of its expected position. `shift` is the
    maximum of those distances: 0 for an exact match, positive for a proximity match.

    The second rarest term prunes nearly all candidate starts, so the long posting lists of common
    terms are read only for the remaining documents.
    """
    terms = _rank_terms_by_rarity(index, phrases).rows
    rare_terms = terms.filter(col("rarity") < 2).select("term").distinct()
    rare_postings = stage(bloom_semi_join(index, rare_terms, "term")).rows
    starts = matching(rare_postings, terms.filter(col("rarity") == 0), "term").select(
        "doc_id",
        "phrase",
        (col("position") - col("offset")).alias("start"),
        "length",
        lit(0).alias("shift"),
    )
    starts = stage(starts).rows
    matches = starts.filter(col("length") == 1)

    second_rarest = terms.filter(col("rarity") == 1)
    starts = stage(
        _intersect_postings(starts, second_rarest, rare_postings, slop, needed=lit(1))
    ).rows
    matches = matches.union(starts.filter(col("length") == 2))

    candidates = bloom_semi_join(index, starts.select("doc_id").distinct(), "doc_id")
    remaining_terms = terms.filter(col("rarity") > 1)
    matches = matches.union(
        _intersect_postings(
            starts, remaining_terms, candidates, slop, col("length") - 2
        )
    )
    end = (col("start") + col("length")).alias("end")
    return matches.select("doc_id", "phrase", "start", end, "shift")


def _rank_terms_by_rarity(index: DataFrame, phrases: DataFrame) -> MaterializedFrame:
    """Return each phrase's terms with their `offset` and `rarity` rank (0 is rarest in the index)."""
    terms = phrases.select("phrase", posexplode("terms").alias("offset", "term"))
    occurrences = bloom_semi_join(
        index.select("term"), terms.select("term").distinct(), "term"
    )
    term_counts = lookup(terms, occurrences.groupBy("term").count(), "term")
    ranked = sort_array(collect_list(struct("count", "offset", "term"))).alias("ranked")
    return stage(
        term_counts.groupBy("phrase")
        .agg(
            ranked,
            count("*").cast("int").alias("length"),
            count("count").alias("known"),
        )
        .filter(col("known") == col("length"))
        .select("phrase", "length", posexplode("ranked").alias("rarity", "entry"))
        .select("phrase", "length", "rarity", "entry.offset", "entry.term")
    )


def _intersect_postings(
    starts: DataFrame, terms: DataFrame, index: DataFrame, slop: int, needed: Column
) -> DataFrame:
    """Return the starts where `needed` of the terms occur within `slop` of their expected positions.

    The join key includes a narrow position bin to avoid skew when a term repeats throughout a
    long document.
    """
    bin_size = 8 * slop + 1
    expected_pos = col("start") + col("offset")
    bins = sequence(
        floor((expected_pos - slop) / bin_size), floor((expected_pos + slop) / bin_size)
    )
    expected_terms = matching(
        starts, terms.select("phrase", "offset", "term"), "phrase"
    )
    postings = bloom_semi_join(index, terms.select("term").distinct(), "term")
    postings = postings.withColumn("stretch", floor(col("position") / bin_size))
    distance = F.abs(col("position") - expected_pos)
    group_keys = ("doc_id", "phrase", "start", "length")
    return (
        expected_terms.withColumn("stretch", explode(bins))
        .join(postings, ["doc_id", "stretch", "term"])
        .filter(distance <= slop)
        .groupBy(*group_keys, "offset")
        .agg(F.min(greatest(distance, "shift")).alias("shift"))
        .groupBy(*group_keys)
        .agg(F.max("shift").alias("shift"), count("*").alias("found"))
        .filter(col("found") == needed)
        .drop("found")
    )


def _split_words() -> Column:
    """Tokenize `text` by splitting on separators, several times faster than extracting each word."""
    return array_remove(split(coalesce("text", lit("")), _SEPARATOR_PATTERN), "")


def _ascii_lower(word: Column) -> Column:
    """Lowercase only A-Z. `lower` is much faster, but would also change non-ASCII letters."""
    return (
        when(octet_length(word) == length(word), lower(word))
        .when(word.rlike("[A-Z]"), translate(word, ascii_uppercase, ascii_lowercase))
        .otherwise(word)
    )
