"""Data quality reports on incoming deliveries: field profiles, uploader metrics and drift."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    min_by,
    octet_length,
    sha2,
    signum,
    struct,
    to_json,
    trunc,
    unhex,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, NumericType, StringType, StructField

from refinery.functions.fields import DAY, record_fields, total, utc_day
from refinery.functions.identity import record_key
from refinery.functions.quality import QualityRule, verdict_counts
from refinery.operators.ranking import top_per_group
from refinery.operators.records import deduplicate_deliveries
from refinery.schema import BUDGET_FLOOR, MEASURES

_DIGEST_BYTES = 32


def profile_fields(df: DataFrame) -> DataFrame:
    """Compute null, empty and exact distinct counts and min/max per record field in one scan.

    For strings and arrays, min and max refer to the length.
    """
    record_schema = df.schema["movies"].dataType
    field_values = inline(array(*map(_token_and_measure, record_schema)))
    all_fields = df.sparkSession.tvf.explode(lit(record_schema.names)).toDF("field")
    count = col("count")
    is_null = col("token").isNull()
    return (
        df.select(field_values)
        .groupBy("field", "token", "measure", "empty")
        .count()
        .unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            total(when(is_null, count)).alias("null_count"),
            total(when(col("empty"), count)).alias("empty_count"),
            F.count("token").alias("distinct_count"),
            F.min("measure").alias("min_value"),
            F.max("measure").alias("max_value"),
        )
    )


def _token_and_measure(field: StructField) -> Column:
    """Build a field's struct with a compact token for distinct counts and a measure for min/max."""
    value = col("movies")[field.name]
    if isinstance(field.dataType, NumericType):
        text = (value + 0).cast("string")
        measure = value
        is_empty = lit(False)
    elif isinstance(field.dataType, ArrayType):
        text = to_json(value)
        measure = array_size(value)
        is_empty = array_size(value) == 0
    else:
        text = value if isinstance(field.dataType, StringType) else value.cast("string")
        measure, is_empty = length(text), text == ""
    digest = unhex(sha2(text, 256))
    token = when(octet_length(text) < _DIGEST_BYTES, text.cast("binary")).otherwise(
        digest
    )
    return struct(
        lit(field.name).alias("field"),
        token.alias("token"),
        measure.cast("double").alias("measure"),
        is_empty.alias("empty"),
    )


def uploader_scorecard(deliveries: DataFrame, floor: float = BUDGET_FLOOR) -> DataFrame:
    """Count clean, failing, undecided, resent and late deliveries per uploader.

    Every delivery of a non-null record after its first counts as resent. Subtracting each
    uploader's first deliveries gives that count without a join back to the individual rows.
    """
    has_record = col("movies").isNotNull()
    is_late = unix_micros("arrived_at") - unix_micros("exported_at") > DAY
    counts = (
        deduplicate_deliveries(
            deliveries,
            "uploader",
            QualityRule.on_records(floor).verdict.alias("verdict"),
            has_record.alias("present"),
            is_late.alias("late"),
        )
        .groupBy("uploader")
        .agg(
            *verdict_counts(),
            *[count_if(name).alias(name) for name in ("present", "late")]
        )
    )
    first_counts = (
        deliveries.filter(has_record)
        .groupBy(record_key(deliveries))
        .agg(min_by("uploader", struct("arrived_at", "delivery_id")).alias("sender"))
        .groupBy("sender")
        .agg(F.count("*").alias("firsts"))
    )
    return counts.join(
        first_counts, col("uploader").eqNullSafe(col("sender")), "left"
    ).select(
        "uploader",
        "deliveries",
        "clean",
        "failing",
        "undecided",
        (col("failing") / col("deliveries")).alias("failing_share"),
        (col("present") - coalesce("firsts", lit(0))).alias("resent"),
        "late",
    )


def failure_alerts(
    deliveries: DataFrame,
    floor: float = BUDGET_FLOOR,
    baseline_days: int = 7,
    factor: Fraction = Fraction(3, 2),
) -> DataFrame:
    """Compute the failure rate per arrival day and flag days above `factor` times the baseline."""
    day = utc_day("arrived_at").alias("arrival_day")
    daily_counts = (
        deduplicate_deliveries(
            deliveries, day, QualityRule.on_records(floor).failing.alias("fails")
        )
        .groupBy("arrival_day")
        .agg(F.count("*").alias("deliveries"), count_if("fails").alias("failing"))
    )
    # An unpartitioned window is safe here: its input has only one row per calendar day.
    window = Window.orderBy(unix_date("arrival_day")).rangeBetween(-baseline_days, -1)
    prior_failures = F.sum("failing").over(window)
    prior_total = F.sum("deliveries").over(window)
    # Compare rates by cross-multiplying. Use decimals because the products can overflow 64 bits.
    observed = col("failing").cast("decimal(20,0)") * prior_total * factor.denominator
    threshold = (
        col("deliveries").cast("decimal(20,0)") * prior_failures * factor.numerator
    )
    return daily_counts.select(
        "*",
        (col("failing") / col("deliveries")).alias("failing_share"),
        (prior_failures / prior_total).alias("baseline_share"),
        coalesce(observed > threshold, lit(False)).alias("alert"),
    )


def value_drift(
    deliveries: DataFrame, bronze: DataFrame, threshold: float = 0.1
) -> DataFrame:
    """Measure the distribution drift of run times and amounts from bronze, per arrival month.

    This detects unit or currency changes that pass the quality rule. `distance` is the total
    variation distance: the fraction of a month's movies that would have to change bucket to match
    bronze's distribution. `drifted` is true when it exceeds `threshold`. Only each movie's latest
    record counts, so repeated deliveries don't skew the result. Records without an Id are excluded.
    """
    month = trunc(utc_day("arrived_at"), "month").alias("month")
    monthly_shares = _bucket_shares(
        deliveries.select("*", month), "arrived_at", "month"
    )
    baseline = _bucket_shares(bronze, "ingesttime").selectExpr(
        "field", "band", "share AS usual"
    )
    excess_share = greatest(col("share") - coalesce("usual", lit(0)), lit(0))
    return (
        monthly_shares.join(baseline, ["field", "band"], "left")
        .groupBy("month", "field")
        .agg(F.sum("count").alias("row_count"), F.sum(excess_share).alias("distance"))
        .withColumn("drifted", F.round("distance", 9) > threshold)
    )


def _bucket_shares(df: DataFrame, timestamp_col: str, *keys: str) -> DataFrame:
    """Build a histogram of each measure from the latest record per movie in each group.

    There is one bucket per power of two, and one each for null, zero and negative values.
    """
    value = col("value")
    bucket = struct(signum(value).alias("sign"), F.floor(log2(value)).alias("power"))
    group_total = F.sum("count").over(Window.partitionBy(*keys, "field"))
    return (
        df.filter(col("movies.Id").isNotNull())
        .groupBy(*keys, "movies.Id")
        .agg(F.max(struct(timestamp_col, *record_fields(*MEASURES))).alias("last"))
        .select(*keys, "last.*")
        .unpivot(list(keys), list(MEASURES), "field", "value")
        .groupBy(*keys, "field", bucket.alias("band"))
        .count()
        .withColumn("share", col("count") / group_total)
    )


def sample_failing_deliveries(
    deliveries: DataFrame, sample_size: int = 5, floor: float = BUDGET_FLOOR
) -> DataFrame:
    """Sample up to `sample_size` failing deliveries per uploader, with sampling weights.

    A row's weight is the number of deliveries it represents. Rows are ranked by the SHA-256 digest
    of the delivery id as a decimal string, so any tool can reproduce the sample.
    """
    failing = deliveries.filter(QualityRule.on_records(floor).failing)
    failing = deduplicate_deliveries(
        failing, "uploader", *record_fields("Id", "RunTime", "Budget")
    )
    sort_key = sha2(col("delivery_id").cast("string"), 256)
    weight = F.count("*") / least(F.count("*"), lit(sample_size))
    weights = failing.groupBy(col("uploader").alias("sender")).agg(
        weight.alias("weight")
    )
    return (
        top_per_group(failing, ["uploader"], [sort_key], sample_size)
        .join(weights, col("uploader").eqNullSafe(col("sender")))
        .drop("place", "sender")
    )
