"""Alternatives to the standard load: upsert, replay, reconciliation and partitioned append."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, struct, when

from refinery.functions.fields import to_int32, silver_fields, utc_day
from refinery.functions.identity import KEY, with_record_key, record_key
from refinery.functions.quality import CLEAN, QualityRule
from refinery.operators.bloom import bloom_lookup
from refinery.operators.lookup import matching, split_by_keys
from refinery.operators.ordered import with_running_aggregate
from refinery.operators.records import (
    clean_or_repaired,
    flatten,
    get_latest_records,
    filter_by_status,
)
from refinery.plans.statuses import final_status
from refinery.schema import BUDGET_FLOOR, LOADED, NEW, QUARANTINED, SILVER_COLUMNS
from refinery.session import tune_for_small_files, run_concurrently
from refinery.sources.location import Location
from refinery.sources.scratch import stage
from refinery.sources.table import Table
from refinery.sources.zones import Zones


def upsert_latest(
    deliveries: DataFrame, silver: Table, floor: float = BUDGET_FLOOR
) -> DataFrame:
    """Replace all silver rows of each incoming movie with its latest record, repaired if needed.

    Movies whose latest record is undecided are skipped. Returns the updated table with each row's
    `action`.
    """
    existing = silver.read()
    latest = get_latest_records(deliveries, *SILVER_COLUMNS[1:])
    flat_df = latest.withColumns(
        {"movie_id": to_int32("Id"), "RunTime": to_int32("RunTime")}
    )
    incoming = clean_or_repaired(flat_df.dropna(subset="movie_id"), floor).select(
        *SILVER_COLUMNS
    )
    existing_ids = (
        existing.select("movie_id").distinct().withColumn("action", lit("updated"))
    )
    changes = stage(
        incoming.join(existing_ids, "movie_id", "left").fillna("inserted", "action")
    )

    unchanged = split_by_keys(existing, changes, "movie_id").unmatched
    merged = unchanged.withColumn("action", lit("kept")).unionByName(changes.rows)
    silver.overwrite(merged, exclude=["action"])
    return merged


def replay_bronze(zones: Zones, floor: float) -> DataFrame:
    """Rebuild silver from all of bronze with the given budget floor, and reset statuses to match.

    Each status depends only on the record itself, so bronze is rewritten without a join. Neither
    write depends on previous statuses, so an interrupted replay is safe to rerun. Returns the
    silver rows with a `repaired` flag.
    """
    bronze = zones.bronze.read()
    silver_df = stage(clean_or_repaired(flatten(bronze), floor).drop("movies")).rows
    run_concurrently(
        zones.spark,
        lambda: zones.silver.overwrite(silver_df, exclude=["repaired"]),
        lambda: zones.bronze.overwrite(
            bronze.withColumn("status", final_status(floor))
        ),
    )
    return silver_df


def requeue_lost(zones: Zones, floor: float = BUDGET_FLOOR) -> DataFrame:
    """Reset loaded records that are missing from silver to 'new', and return bronze.

    The next load in append mode restores them. Each silver row matches at most one record. Rows are
    matched first against the output of the standard load, then against the output of repairing
    only the failing fields. Remaining rows are matched to records repaired by other means, using
    the columns that no repair modifies.
    """
    row = struct(*SILVER_COLUMNS).alias("row")
    rule = QualityRule.on_rows(floor)
    loaded = filter_by_status(zones.bronze.read(), LOADED).filter(
        col("movies").isNotNull()
    )
    flat_df = loaded.select(record_key(loaded), *silver_fields()).distinct()

    def build_expected_row(only_failing: bool) -> Column:
        repairs = rule.repairs(only_failing)
        values = [repairs.get(name, col(name)).alias(name) for name in SILVER_COLUMNS]
        return when(rule.failing, struct(*values)).otherwise(row)

    verdict = col("verdict")
    stable_fields = col("row").dropFields("Budget", "RunTime")
    records = flat_df.select(
        KEY,
        rule.verdict.alias("verdict"),
        build_expected_row(only_failing=False).alias("row"),
        build_expected_row(only_failing=True).alias("careful"),
    )
    records, surplus = _find_unmatched(
        records, zones.silver.read().groupBy(row).count()
    )
    records, surplus = _find_unmatched(
        records.withColumn("row", col("careful")), surplus
    )
    surplus = surplus.groupBy(stable_fields.alias("row")).agg(
        F.sum("count").alias("count")
    )
    unmatched, _ = _find_unmatched(
        records.filter(verdict != CLEAN).withColumn("row", stable_fields), surplus
    )
    missing_keys = records.filter(verdict == CLEAN).select(KEY)
    missing_keys = missing_keys.union(
        unmatched.filter(verdict == QUARANTINED).select(KEY)
    )

    flagged = bloom_lookup(
        with_record_key(zones.bronze.read()),
        missing_keys.withColumn("to", lit(NEW)),
        KEY,
    )
    requeued = flagged.withColumn("status", coalesce("to", "status"))
    return zones.bronze.overwrite(requeued, exclude=[KEY, "to"])


def _find_unmatched(
    records: DataFrame, row_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Match up to `count` records per `row`; return the unmatched records and surplus row counts.

    Records are ranked only when a row has too few copies: clean records first, then by key.
    """
    records = stage(records).rows
    grouped = row_counts.union(records.select("row", lit(-1))).groupBy("row")
    net_counts = stage(
        grouped.agg(F.sum("count").alias("count")).filter("count <> 0")
    ).rows
    candidates = matching(records, net_counts.filter("count < 0"), "row").withColumn(
        "one", lit(1)
    )
    ranked = with_running_aggregate(
        candidates, ["row"], ["verdict", KEY], F.sum, "one", "place", overall="all"
    )
    unmatched = ranked.filter(col("place") > col("all") + col("count"))
    return unmatched.select(records.columns), net_counts.filter("count > 0")


def load_export_days(
    deliveries: DataFrame, path: str, floor: float = BUDGET_FLOOR
) -> DataFrame:
    """Append clean records to a table partitioned by export day, and return that table.

    Records are deduplicated per day. Only keys in the affected partitions are read and only missing
    rows are appended, so no files are rewritten and the load is idempotent.
    """
    spark = deliveries.sparkSession
    clean = deliveries.filter(QualityRule.on_records(floor).clean).dropna(
        subset="exported_at"
    )
    day = utc_day("exported_at").alias("export_day")
    incoming = clean.select("movies", record_key(clean), day).dropDuplicates(
        [KEY, "export_day"]
    )
    reader = spark.read.schema(incoming.schema)

    with tune_for_small_files(spark):
        if Location(spark, path).exists():
            # Safe to collect: one value per calendar day, regardless of row count.
            days = clean.agg(collect_set(day)).first()[0]
            existing = reader.parquet(path).filter(col("export_day").isin(days))
            incoming = incoming.join(existing, [KEY, "export_day"], "left_anti")
        # Rebalance to write each small partition as one file and split large ones across tasks.
        incoming.hint("rebalance", "export_day").write.parquet(
            path, "append", partitionBy="export_day"
        )
        return reader.parquet(path)
