"""Read-only data quality reports on the bronze and silver tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
)

from refinery.functions.fields import holds, total
from refinery.functions.identity import KEY, with_record_key
from refinery.functions.quality import UNDECIDED, QualityRule
from refinery.operators.lookup import lookup
from refinery.operators.records import clean_or_repaired, flatten, filter_by_status
from refinery.schema import BUDGET_FLOOR, LOADED, NEW, QUARANTINED, SILVER_COLUMNS


def compute_repair_impact(bronze: DataFrame, floor: float = BUDGET_FLOOR) -> DataFrame:
    """Summarise how the standard repair would change quarantined records, by violated rule."""
    cause = coalesce(QualityRule.on_rows(floor).broken_rule, lit("none"))
    budget = col("Budget")
    runtime = col("RunTime")
    return (
        flatten(filter_by_status(bronze, QUARANTINED))
        .groupBy(cause.alias("cause"))
        .agg(
            count("*").alias("records"),
            count_if(budget > floor).alias("budgets_lowered"),
            total(when(budget > floor, budget - floor)).alias("budget_lost"),
            count_if(~holds(budget >= floor)).alias("budgets_raised"),
            count_if(runtime < 0).alias("runtimes_flipped"),
            count_if(~holds(runtime != 0)).alias("runtimes_left_invalid"),
        )
    )


def compute_daily_backlog(bronze: DataFrame, floor: float = BUDGET_FLOOR) -> DataFrame:
    """Return status counts, stuck new rows and the cumulative backlog per ingest date."""
    status = col("status")
    known_statuses = (NEW, QUARANTINED, LOADED)
    daily = bronze.groupBy("ingestdate").agg(
        *[count_if(status == name).alias(f"{name}_rows") for name in known_statuses],
        count_if(~status.isin(*known_statuses)).alias("other_rows"),
        count_if((status == NEW) & QualityRule.on_records(floor).undecided).alias(
            "stuck_rows"
        ),
    )
    backlog = col("new_rows") + col("quarantined_rows")
    # The unpartitioned window is safe: its input is one row per day, regardless of bronze's size.
    return daily.withColumn(
        "open_to_date", F.sum(backlog).over(Window.orderBy("ingestdate"))
    )


def find_invalid_statuses(bronze: DataFrame, floor: float = BUDGET_FLOOR) -> DataFrame:
    """Count bronze rows with a status the pipeline would not assign, by status and verdict.

    Rows with an 'unknown_status' are never processed. The standard repair would overwrite the
    budget of 'wrongly_quarantined' rows. Any 'loaded_undecided' rows that reached silver bypassed
    the normal load. Filtering first means only the few invalid rows are hashed and shuffled.
    """
    status = col("status")
    verdict = QualityRule.on_records(floor).verdict
    finding = (
        when(~status.isin(NEW, QUARANTINED, LOADED), "unknown_status")
        .when((status == QUARANTINED) & (verdict != QUARANTINED), "wrongly_quarantined")
        .when((status == LOADED) & (verdict == UNDECIDED), "loaded_undecided")
    )
    return (
        with_record_key(bronze.filter(finding.isNotNull()))
        .groupBy(finding.alias("finding"), status, verdict.alias("verdict"))
        .agg(
            count("*").alias("row_count"),
            count_distinct(KEY).alias("records"),
            F.min("ingestdate").alias("first_ingestdate"),
        )
    )


def compare_budget_floors(
    bronze: DataFrame, floors: Sequence[int], current_floor: float = BUDGET_FLOOR
) -> DataFrame:
    """Count distinct records by verdict for each candidate budget floor in a single pass."""
    is_currently_clean = QualityRule.on_rows(current_floor).clean

    def count_verdicts(floor: int) -> Column:
        is_clean = QualityRule.on_rows(floor).clean
        return struct(
            lit(floor).cast("bigint").alias("budget_floor"),
            count_if(is_clean).alias("clean"),
            count_if(~is_clean).alias("quarantined"),
            count_if(is_clean.isNull()).alias("undecided"),
            count_if(~is_clean.eqNullSafe(is_currently_clean)).alias("changed"),
        )

    records = flatten(bronze.filter(col("movies").isNotNull()))
    return records.agg(array(*map(count_verdicts, floors)).alias("all")).select(
        inline("all")
    )


def reconcile(
    bronze: DataFrame, silver: DataFrame, floor: float = BUDGET_FLOOR
) -> DataFrame:
    """Return movies whose silver rows differ from those expected from loaded bronze records.

    Both sides are unioned and counted per distinct row in one aggregation, which avoids a join.
    """
    expected = clean_or_repaired(flatten(filter_by_status(bronze, LOADED)), floor)
    tagged = expected.select(*SILVER_COLUMNS, lit(True).alias("expected")).union(
        silver.select(*SILVER_COLUMNS, lit(False))
    )
    expected_count = col("wanted")
    actual_count = col("found")
    finding = (
        when(col("actual_rows") == 0, "missing")
        .when(col("expected_rows") == 0, "orphan")
        .otherwise("differs")
    )
    return (
        tagged.groupBy(*SILVER_COLUMNS)
        .agg(
            count_if("expected").alias("wanted"),
            count_if(~col("expected")).alias("found"),
        )
        .groupBy("movie_id")
        .agg(
            F.sum(expected_count).alias("expected_rows"),
            F.sum(actual_count).alias("actual_rows"),
            F.sum(expected_count - least(expected_count, actual_count)).alias(
                "missing_rows"
            ),
            F.sum(actual_count - least(expected_count, actual_count)).alias(
                "surplus_rows"
            ),
        )
        .filter("missing_rows + surplus_rows > 0")
        .withColumn("finding", finding)
    )


def run_silver_checks(
    silver: DataFrame, languages: DataFrame, floor: float = BUDGET_FLOOR
) -> DataFrame:
    """Run the pre-publish checks on silver and return the violation count for each.

    Silver is scanned once and aggregated by distinct row, then by movie id, then overall.
    """
    known_codes = languages.select(
        col("Originallanguage").alias("OriginalLanguage")
    ).distinct()
    row_counts = silver.groupBy(*SILVER_COLUMNS).agg(count("*").alias("copies"))
    row_counts = lookup(
        row_counts, known_codes.withColumn("known", lit(True)), "OriginalLanguage"
    )

    copies = col("copies")
    has_id = col("movie_id").isNotNull()
    has_unknown_language = col("OriginalLanguage").isNotNull() & col("known").isNull()
    row_checks = {
        "row_repeated": copies - 1,
        "runtime_invalid": when(~holds(col("RunTime") > 0), copies),
        "budget_invalid": when(~holds(col("Budget") >= floor), copies),
        "language_unknown": when(has_unknown_language, copies),
    }
    id_checks = {
        "id_null": when(~has_id, copies),
        "id_repeated": when(has_id, copies - 1),
    }
    checks = id_checks | {name: col(name) for name in row_checks}
    return (
        row_counts.groupBy("movie_id")
        .agg(*_build_sum_columns(copies=copies, **row_checks))
        .agg(*_build_sum_columns(total_rows=copies, **checks))
        .unpivot("total_rows", list(checks), "check_name", "violations")
        .select("check_name", "violations", "total_rows")
        .withColumn("passed", col("violations") == 0)
    )


def _build_sum_columns(**columns: Column) -> list[Column]:
    return [total(column).alias(name) for name, column in columns.items()]
