"""Queries that load the silver table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from refinery.functions.fields import record_fields
from refinery.plans.load import SilverLoad
from refinery.plans.silver import (
    load_export_days,
    replay_bronze,
    requeue_lost,
    upsert_latest,
)
from refinery.queries import common_sql as sql
from refinery.queries.refresh import FOURTH_QUARTER
from refinery.sources.datasets import read_dataset, create_sandbox_zones
from refinery.sources.zones import Zones


def load_new_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite silver with the clean new records and update the statuses in bronze.

    Failing records are quarantined for repair, and undecided records stay 'new'. Returns silver.
    """
    load = SilverLoad(create_sandbox_zones(spark, data_dir, "bronze"))
    silver_df = load.load_clean()
    load.mark_checked()
    return silver_df


LOAD_NEW_BRONZE_TO_SILVER_SQL = f"""
    SELECT {sql.silver_columns()} FROM {sql.records_with_status("new")} WHERE {sql.CLEAN}"""


def append_clean_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the clean new records to the existing silver table and return the full table.

    The raw record column is dropped. A schema mismatch with silver rejects the entire write.
    """
    zones = create_sandbox_zones(spark, data_dir, "bronze", "silver")
    SilverLoad(zones, silver_mode="append").load_clean()
    return zones.silver.read()


APPEND_CLEAN_TO_SILVER_SQL = (
    f"{sql.SILVER_ROWS} UNION ALL {LOAD_NEW_BRONZE_TO_SILVER_SQL}"
)


def repair_quarantine_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the quarantined records, append them to silver and mark them as loaded.

    This is the standard repair: it sets the budget to the floor and the runtime to its absolute
    value, without revalidating. Returns the full silver table.
    """
    zones = create_sandbox_zones(spark, data_dir, "bronze", "silver")
    load = SilverLoad(zones)
    load.load_repaired()
    load.mark_repaired()
    return zones.silver.read()


REPAIR_QUARANTINE_TO_SILVER_SQL = f"""
    {sql.SILVER_ROWS}
    UNION ALL SELECT {sql.repaired_columns()} FROM {sql.records_with_status("quarantined")}"""


def resume_load_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted load, resume it using only the stored tables, and return silver.

    The load stops at the worst-case point: after the repaired rows are appended to silver, but
    before their statuses are updated in bronze.
    """
    interrupted_load = SilverLoad(create_sandbox_zones(spark, data_dir, "bronze"))
    interrupted_load.load_clean()
    interrupted_load.mark_checked()
    interrupted_load.load_repaired()

    zones = Zones(spark, interrupted_load.zones.base.path)
    SilverLoad(zones).resumed().run()
    return zones.silver.read()


RESUME_LOAD_AFTER_STOP_SQL = sql.loaded_and_repaired("stored_bronze")


def upsert_silver_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record of each delivered movie into silver.

    All existing versions of that movie are replaced by one current row. Returns the full silver
    table, with each row labeled 'inserted', 'updated' or 'kept'.
    """
    silver_table = create_sandbox_zones(spark, data_dir, "silver").silver
    return upsert_latest(read_dataset(spark, data_dir, "movie_raw"), silver_table)


UPSERT_SILVER_BY_MOVIE_SQL = f"""
    WITH changes AS (
        SELECT * FROM (
            SELECT {sql.silver_columns()} FROM {sql.LATEST_DELIVERIES} WHERE {sql.CLEAN}
            UNION ALL SELECT {sql.repaired_columns()} FROM {sql.LATEST_DELIVERIES} WHERE {sql.FAILING})
        WHERE movie_id IS NOT NULL)
    SELECT *, 'kept' AS action FROM ({sql.SILVER_ROWS}) ANTI JOIN changes USING (movie_id)
    UNION ALL SELECT *, 'updated' FROM changes SEMI JOIN stored_silver USING (movie_id)
    UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN stored_silver USING (movie_id)"""


def replay_bronze_under_new_floor(
    spark: SparkSession, data_dir: str, budget_floor: float = 500_000
) -> DataFrame:
    """Rebuild silver from bronze with a different budget floor, without rereading the source files.

    Bronze retains the original budgets that earlier repairs replaced, so a lower floor restores them.
    """
    return replay_bronze(create_sandbox_zones(spark, data_dir, "bronze"), budget_floor)


REPLAY_BRONZE_UNDER_NEW_FLOOR_SQL = f"""
    WITH records AS (SELECT DISTINCT movies FROM stored_bronze)
    SELECT {sql.silver_columns()}, false AS repaired
    FROM records WHERE {sql.RUNTIME} > 0 AND movies.Budget >= 500000
    UNION ALL
    SELECT {sql.repaired_columns(500000)}, true
    FROM records WHERE {sql.RUNTIME} <= 0 OR movies.Budget < 500000"""


def requeue_lost_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset loaded records that are missing from silver to 'new' and return the bronze statuses.

    Use this when a reconciliation finds missing rows: the next load restores them.
    """
    bronze_df = requeue_lost(create_sandbox_zones(spark, data_dir, "bronze", "silver"))
    return bronze_df.select(*record_fields("Id"), "ingesttime", "status")


def backfill_late_days(
    spark: SparkSession, data_dir: str, cutoff: datetime = FOURTH_QUARTER
) -> DataFrame:
    """Load records that arrived before a cutoff, backfill the rest, and compare daily row counts.

    Late-arriving records belong to export days that are already stored. The data is partitioned by
    day, so the cost of a load depends only on the affected partitions.
    """
    raw_df = read_dataset(spark, data_dir, "movie_raw")
    path = create_sandbox_zones(spark, data_dir).path("clean_by_day")
    is_before_cutoff = col("arrived_at") < cutoff
    before_df = load_export_days(raw_df.filter(is_before_cutoff), path)
    after_df = load_export_days(raw_df.filter(~is_before_cutoff), path)

    rows_before = coalesce("count", lit(0))
    action = (
        when(rows_before == 0, "added")
        .when(col("rows_after") > rows_before, "extended")
        .otherwise("unchanged")
    )
    return (
        after_df.groupBy("export_day")
        .agg(count("*").alias("rows_after"), F.sum("movies.Budget").alias("budget_sum"))
        .join(before_df.groupBy("export_day").count(), "export_day", "left")
        .withColumns({"rows_before": rows_before, "action": action})
        .select("export_day", "rows_before", "rows_after", "budget_sum", "action")
    )


BACKFILL_LATE_DAYS_SQL = f"""
    SELECT export_day, count(*) FILTER (early) AS rows_before, count(*) AS rows_after,
           sum(movies.Budget) AS budget_sum,
           CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after > rows_before THEN 'extended'
                ELSE 'unchanged' END AS action
    FROM (
        SELECT {sql.utc_date("exported_at")} AS export_day, movies,
               min({sql.utc_date("arrived_at")}) < DATE '2024-10-01' AS early
        FROM movie_raw WHERE exported_at IS NOT NULL AND {sql.CLEAN} GROUP BY 1, 2)
    GROUP BY export_day"""
