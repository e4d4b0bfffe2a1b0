"""Version history, field-level changes and golden records built from each movie's deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when

from refinery.functions.fields import has_text, holds, to_int32, record_fields
from refinery.operators.ordered import collapse_runs, with_lag
from refinery.operators.records import recency_key
from refinery.schema import BUDGET_FLOOR, MEASURES

_ORDER_COLUMNS = ("exported_at", "delivery_id")


def version_history(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with the validity interval and full record per movie version.

    Consecutive identical records form one version. Reverting to an earlier record starts a new one.
    """
    return collapse_runs(
        _filter_dated_deliveries(deliveries, col("movies")),
        ["Id"],
        _ORDER_COLUMNS,
        "movies",
    ).select(
        "Id",
        col("run").alias("version"),
        col("exported_at").alias("valid_from"),
        col("following.exported_at").alias("valid_to"),
        col("length").alias("deliveries"),
        "movies",
    )


def field_changes(deliveries: DataFrame) -> DataFrame:
    """Return one row for each measure that changed since the movie's previous delivery."""
    df = _filter_dated_deliveries(deliveries, *record_fields(*MEASURES))
    df = with_lag(df, ["Id"], _ORDER_COLUMNS, struct(*MEASURES), "old")

    def detect_change(field: str) -> Column:
        old, new = col("old")[field], col(field)
        values = old.cast("double").alias("old_value"), new.cast("double").alias(
            "new_value"
        )
        return when(~old.eqNullSafe(new), struct(lit(field).alias("field"), *values))

    return (
        df.filter(col("old").isNotNull())
        .withColumn("change", explode(array(*map(detect_change, MEASURES))))
        .filter(col("change").isNotNull())
        .select("*", "change.*")
        .select("delivery_id", "field", "Id", "exported_at", "old_value", "new_value")
    )


def build_golden_records(
    deliveries: DataFrame, floor: float = BUDGET_FLOOR
) -> DataFrame:
    """Build one row per movie from the latest valid value of each field.

    `older_fields` counts the fields filled from a delivery older than the movie's latest.
    """
    record = col("movies")
    runtime = to_int32("movies.RunTime")
    title = record["Title"]
    language = record["OriginalLanguage"]
    fields = {
        "Title": when(has_text(title), title),
        "OriginalLanguage": when(has_text(language), language),
        "RunTime": when(runtime > 0, runtime),
        "Budget": when(record["Budget"] >= floor, record["Budget"]),
        "Revenue": when(record["Revenue"] > 0, record["Revenue"]),
        "Price": record["Price"],
    }
    latest_valid_values = [
        F.max(
            when(value.isNotNull(), struct(*_ORDER_COLUMNS, value.alias("value")))
        ).alias(name)
        for name, value in fields.items()
    ]
    is_older = [
        holds(col(name)["delivery_id"] != col("latest.delivery_id")) for name in fields
    ]
    return (
        deliveries.filter(record["Id"].isNotNull())
        .groupBy(*record_fields("Id"))
        .agg(F.max(recency_key()).alias("latest"), *latest_valid_values)
        .select(
            "Id",
            *[col(name)["value"].alias(name) for name in fields],
            sum(flag.cast("int") for flag in is_older).alias("older_fields"),
        )
    )


def _filter_dated_deliveries(deliveries: DataFrame, *columns: Column) -> DataFrame:
    """Keep deliveries with an Id and an export time. Downstream windows deduplicate replays."""
    dated = deliveries.filter(
        col("movies.Id").isNotNull() & col("exported_at").isNotNull()
    )
    return dated.select(*record_fields("Id"), *_ORDER_COLUMNS, *columns)
