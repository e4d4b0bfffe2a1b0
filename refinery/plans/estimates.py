"""Low-cost feed statistics computed from mergeable sketches and partial aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    spark_partition_id,
    trunc,
    when,
)

from refinery.functions.fields import record_fields, utc_day
from refinery.functions.identity import FINGERPRINT, record_fingerprint
from refinery.operators.bloom import build_filter, probe_filter
from refinery.operators.records import deduplicate_deliveries
from refinery.schema import MEASURES
from refinery.sources.table import Table

# 2^14 HLL registers give a standard error of 0.8%; the KLL sketch has a rank error of 0.15%.
HLL_LG_REGISTERS = 14
KLL_SIZE = 2000
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
TASKS_PER_MERGE = 1000


def distinct_volumes(deliveries: DataFrame) -> DataFrame:
    """Count rows and estimate distinct movies and records per arrival day, per month and overall.

    HLL sketches are built once, by day, then unioned for the monthly and overall estimates.
    Records are hashed first, because a task that processes many days sorts its input.
    """
    day = utc_day("arrived_at").alias("day")
    records_df = deliveries.select(
        day, *record_fields("Id"), record_fingerprint(deliveries)
    )
    daily_sketches_df = records_df.groupBy("day", _merge_salt()).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("Id", HLL_LG_REGISTERS).alias("movies"),
        hll_sketch_agg(FINGERPRINT, HLL_LG_REGISTERS).alias("records"),
    )
    level = when(grouping("day") == 0, "day").when(grouping("month") == 0, "month")
    sketch_cols = ("movies", "records")
    return (
        daily_sketches_df.withColumn("month", trunc("day", "month"))
        .rollup("month", "day")
        .agg(
            level.otherwise("all").alias("level"),
            F.sum("row_count").alias("row_count"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_cols
            ],
        )
        .select(
            "level",
            coalesce("day", "month").alias("period_start"),
            "row_count",
            *sketch_cols,
        )
    )


def field_quantiles(
    deliveries: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the raw run time, budget, revenue and price per language."""
    values = {field: col("movies")[field].cast("double") for field in MEASURES}
    sketches = [
        kll_sketch_agg_double(values[name], KLL_SIZE).alias(name) for name in MEASURES
    ]
    probabilities = lit([pct / 100 for pct in percentiles])
    estimates = kll_sketch_get_quantile_double("sketch", probabilities)
    pairs = explode(map_from_arrays(lit(list(percentiles)), estimates))
    return (
        deliveries.groupBy(*record_fields("OriginalLanguage"), _merge_salt())
        .agg(*sketches)
        .unpivot("OriginalLanguage", list(MEASURES), "field", "sketch")
        .groupBy("OriginalLanguage", "field")
        .agg(kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"))
        .withColumn("value_count", kll_sketch_get_n_double("sketch"))
        .filter("value_count > 0")
        .select(
            "OriginalLanguage", "field", "value_count", pairs.alias("pct", "estimate")
        )
        .select("OriginalLanguage", "field", "pct", "value_count", "estimate")
    )


def find_heavy_hitter_ids(
    deliveries: DataFrame, support_denominator: int = 2000
) -> DataFrame:
    """Return Ids that account for at least 1/`support_denominator` of rows with a non-null Id.

    The counts are exact. Only the Id column is read and counts are partially aggregated before
    the shuffle. This scales better than Spark's frequent-items sketch, which merges in one task.
    """
    ids_df = deliveries.select(*record_fields("Id")).dropna()
    return (
        ids_df.groupBy("Id")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", ids_df.agg(count("*")).scalar())
        .filter(col("estimated_rows") * support_denominator >= col("total_rows"))
    )


def save_bronze_bloom_filter(bronze: DataFrame, bloom_table: Table) -> None:
    """Save a Bloom filter of the bronze records, using just over two bytes per record."""
    fingerprints_df = bronze.select(record_fingerprint(bronze))
    bloom_table.overwrite(build_filter(fingerprints_df, FINGERPRINT, bronze.count()))


def probe_bronze_bloom_filter(deliveries: DataFrame, bloom_table: Table) -> DataFrame:
    """Flag delivered records that may already exist in bronze, with no false negatives."""
    records_df = deliveries.filter(col("movies").isNotNull())
    records_df = records_df.select(
        "delivery_id", *record_fields("Id"), record_fingerprint(records_df)
    )
    probed_df = probe_filter(
        records_df, FINGERPRINT, bloom_table.stored(), "maybe_seen"
    )
    return deduplicate_deliveries(probed_df, "Id", "maybe_seen")


def _merge_salt() -> Column:
    """Return a salt for two-stage merging, since every task emits a sketch for a common group."""
    return floor(spark_partition_id() / TASKS_PER_MERGE).alias("lane")
