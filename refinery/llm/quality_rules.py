"""Interpretable quality rules, learned from labelled documents by sequential covering.

Rules are grown and pruned as in IREP* (Cohen, "Fast Effective Rule Induction", 1995). Every step
is a Spark aggregation over all labelled rows; only bounded-size histograms reach the driver.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    floor,
    lit,
    log1p,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from refinery.llm.documents import with_labels
from refinery.llm.text_statistics import text_statistics
from refinery.sources.scratch import scratch_scope, stage

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Features available to rules. Integer values keep thresholds consistent in training and inference.
FEATURES = {
    "symbols_per_1000_chars": "1000 * n_symbols div greatest(word_chars, 1)",
    "capitals_per_1000_chars": "1000 * n_capitals div greatest(word_chars, 1)",
    "distinct_per_1000_words": "1000 * n_distinct_words div greatest(n_words, 1)",
    "repeated_per_1000_words": "1000 * n_repeat_words div greatest(n_words, 1)",
    "duplicates_per_1000_lines": "1000 * n_dup_lines div greatest(n_lines, 1)",
    "chars_per_10_words": "10 * word_chars div greatest(n_words, 1)",
    "words_per_line": "n_words div greatest(n_lines, 1)",
    "words": "n_words",
}


class Condition(NamedTuple):
    feature: str
    at_least: bool
    threshold: int

    def holds(self) -> Column:
        value = expr(FEATURES[self.feature])
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold}"


class Rule(NamedTuple):
    """A rule that rejects documents matching all of its conditions."""

    conditions: tuple[Condition, ...] = ()

    def holds(self) -> Column:
        return reduce(lambda acc, cond: acc & cond.holds(), self.conditions, lit(True))

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


class _Coverage(NamedTuple):
    """Per-class counts of the labelled documents that a rule covers."""

    bad: int
    good: int

    @property
    def precision(self) -> float:
        return self.bad / max(self.bad + self.good, 1)


def classify_by_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn rules from `labels` (doc_id, quality) and apply them, scanning the texts only once.

    Returns the output of `apply_rules` for every row of `docs`, including duplicates and rows with
    a null id. Null text has no words and is rejected. Other columns are ignored.
    Null labels are excluded from training. Unless both classes are present, only base rules apply.
    """
    statistics = stage(text_statistics(docs)).rows
    return apply_rules(statistics, learn_rules(statistics, labels))


def apply_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `base_failed`, `kept` and `rejected_by` (the first matching rule) to the statistics."""
    reason = decision_list(rules)
    columns = {
        "base_failed": _fails_base_rules(),
        "kept": reason.isNull(),
        "rejected_by": reason,
    }
    return statistics.withColumns(columns)


def decision_list(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression naming the first matching rule, or null. Base rules come first."""
    repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base = when(col("n_words") < MIN_WORDS, "too short").when(
        repetitive, "too repetitive"
    )
    return reduce(lambda cases, rule: cases.when(rule.holds(), str(rule)), rules, base)


def learn_rules(
    statistics: DataFrame,
    labels: DataFrame,
    min_support: float = 0.0005,
    max_conditions: int = 4,
) -> list[Rule]:
    """Learn rules to reject the bad documents that pass the base rules.

    Each rule is grown on two thirds of the labelled rows and pruned on the rest. The rows it covers
    are removed before the next is learned. Training stops when a rule's precision is at most 0.5,
    or it covers fewer bad rows than the larger of two and `min_support` times the labelled rows.
    """
    with scratch_scope():
        labelled = with_labels(statistics.filter(~_fails_base_rules()), labels)
        remaining = stage(
            labelled.withColumn("prunes", pmod(xxhash64("doc_id"), 3) == 0)
        ).rows
        min_covered = max(2, min_support * remaining.count())
        rules: list[Rule] = []
        while (
            grown := _grow_rule(remaining.filter(~col("prunes")), max_conditions)
        ).conditions:
            rule, coverage = _prune_rule(remaining, grown)
            if coverage.bad < min_covered or coverage.precision <= 0.5:
                break
            rules.append(rule)
            remaining = remaining.filter(~rule.holds())
        return rules


def _fails_base_rules() -> Column:
    return decision_list([]).isNotNull()


def _grow_rule(df: DataFrame, max_conditions: int) -> Rule:
    """Add the condition with the best FOIL gain until the rule covers no good document."""
    rule = Rule()
    while len(rule.conditions) < max_conditions:
        candidates = _score_conditions(df.filter(rule.holds()))
        gain, condition, coverage = max(
            candidates, key=lambda x: x[0], default=(0, None, None)
        )
        if gain <= 0:
            break
        rule = Rule((*rule.conditions, condition))
        if not coverage.good:
            break
    return rule


def _score_conditions(df: DataFrame) -> Iterator[tuple[float, Condition, _Coverage]]:
    """Yield (gain, condition, coverage) for both sides of each midpoint between adjacent bins."""
    for feature_idx, bins in groupby(
        _feature_histograms(df), key=lambda row: row.feature
    ):
        feature, bins = list(FEATURES)[feature_idx], list(bins)
        total = _Coverage(sum(row.bad for row in bins), sum(row.good for row in bins))
        below = _Coverage(0, 0)
        for lower, upper in zip(bins, bins[1:]):
            below = _Coverage(below.bad + lower.bad, below.good + lower.good)
            above = _Coverage(total.bad - below.bad, total.good - below.good)
            threshold = (lower.greatest + upper.least + 1) // 2
            for at_least, coverage in ((True, above), (False, below)):
                if coverage.bad:
                    gain = coverage.bad * math.log2(
                        coverage.precision / total.precision
                    )
                    yield gain, Condition(feature, at_least, threshold), coverage


def _feature_histograms(df: DataFrame) -> list:
    """Collect label counts by feature and bin. Bins grow by 2%, so a feature has at most 2,200."""
    values = posexplode(array(*map(expr, FEATURES.values()))).alias("feature", "value")
    bins = (
        df.select("label", values)
        .groupBy("feature", floor(log1p("value") * 50).alias("bin"))
        .agg(
            count_if(col("label") == 0).alias("bad"),
            count_if(col("label") == 1).alias("good"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
    )
    return sorted(bins.collect())


def _prune_rule(df: DataFrame, grown: Rule) -> tuple[Rule, _Coverage]:
    """Return the shortest rule prefix that scores best on the pruning set, and its coverage.

    If it covers more good than bad rows there, the coverage counts the pruning set only.
    """
    prefixes = [Rule(grown.conditions[: n + 1]) for n in range(len(grown.conditions))]

    def count_coverage(subset: Column) -> Column:
        def count_labels(rule: Rule) -> list[Column]:
            return [
                count_if(subset & rule.holds() & (col("label") == y)) for y in (0, 1)
            ]

        return array(*[array(count_labels(rule)) for rule in prefixes])

    counts = df.agg(count_coverage(col("prunes")), count_coverage(lit(True))).first()
    pruning, overall = ([_Coverage(*pair) for pair in pairs] for pairs in counts)
    best = max(range(len(prefixes)), key=lambda n: pruning[n].bad - pruning[n].good)
    return (
        prefixes[best],
        (pruning if pruning[best].good > pruning[best].bad else overall)[best],
    )
