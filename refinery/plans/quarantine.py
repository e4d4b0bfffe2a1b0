"""Jobs for records that don't pass the quality rule."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
)

from refinery.functions.fields import holds, record_fields, silver_fields
from refinery.functions.identity import KEY, record_key
from refinery.functions.quality import (
    CLEAN,
    UNDECIDED,
    QualityRule,
    label_matching_fields,
    record_unless_clean,
)
from refinery.operators.lookup import lookup
from refinery.operators.medians import median_bounds
from refinery.operators.records import (
    distinct_records,
    flatten,
    repair,
    split_by_rule,
    filter_by_status,
)
from refinery.plans.statuses import advance_status, set_status
from refinery.schema import BUDGET_FLOOR, LOADED, NEW, QUARANTINED, SILVER_COLUMNS
from refinery.session import run_concurrently
from refinery.sources.scratch import MaterializedFrame, stage
from refinery.sources.zones import Zones

HELD = "held"
_IMPUTED_FIELDS = ("RunTime", "Budget")


def split_records(
    records: DataFrame, zones: Zones, floor: float = BUDGET_FLOOR
) -> DataFrame:
    """Deduplicate records and write them to split/clean, split/quarantined and split/undecided.

    All three tables are written in a single pass. The raw record is dropped from clean rows before
    the shuffle and retained for the others. Returns the rows of all three with their verdict.
    """
    rule = QualityRule.on_rows(floor)
    flat_df = records.select(
        record_unless_clean(floor), record_key(records), *silver_fields()
    )
    verdict_columns = {"verdict": rule.verdict, "broken_rule": rule.broken_rule}
    classified = flat_df.distinct().drop(KEY).withColumns(verdict_columns)
    out_dir = zones.base / f"split/files-{uuid4().hex}"
    classified.withColumn("part", col("verdict")).write.parquet(
        out_dir.path, partitionBy="part"
    )

    for verdict in (CLEAN, QUARANTINED, UNDECIDED):
        partition_dir = out_dir / f"part={verdict}"
        partition_dir.make_folder()
        projected = classified.drop("movies") if verdict == CLEAN else classified
        zones.table(f"split/{verdict}").adopt(partition_dir.path, projected.schema)
    return zones.spark.read.schema(classified.schema).parquet(
        out_dir.path, recursiveFileLookup=True
    )


def repair_and_recheck(
    zones: Zones, floor: float = BUDGET_FLOOR, run_id: str | None = None
) -> DataFrame:
    """Repair only the failing fields of quarantined records and load those that pass revalidation.

    The rest are written to the quarantine table and stay quarantined in bronze. Returns both groups
    with their outcome. Retrying with the same `run_id` does not duplicate silver rows.
    """
    bronze = zones.bronze.read()
    repaired = repair(
        flatten(filter_by_status(bronze, QUARANTINED)), floor, only_failing=True
    )
    outcome = when(QualityRule.on_rows(floor).clean, LOADED).otherwise(HELD)
    repaired_values = QualityRule.on_records(floor).repairs(only_failing=True)
    recheck_rule = QualityRule(
        repaired_values["RunTime"], repaired_values["Budget"], floor
    )
    rechecked, updated_bronze = run_concurrently(
        zones.spark,
        lambda: stage(repaired.withColumn("outcome", outcome)).rows,
        lambda: advance_status(bronze, QUARANTINED, when(recheck_rule.clean, LOADED)),
    )

    is_valid = col("outcome") == LOADED
    run_concurrently(
        zones.spark,
        lambda: zones.silver.write(
            rechecked.filter(is_valid), ["movies", "outcome"], label=run_id
        ),
        lambda: zones.table("quarantine").overwrite(
            rechecked.filter(~is_valid), ["outcome"]
        ),
    )
    zones.bronze.overwrite(updated_bronze, label=run_id)
    return rechecked


def repair_from_versions(
    zones: Zones, floor: float = BUDGET_FLOOR, run_id: str | None = None
) -> DataFrame:
    """Repair and load quarantined records using a clean bronze record of the same movie.

    An invalid or missing runtime or budget is copied from the most recently ingested clean record,
    breaking ties by highest budget, then runtime. This uses an observed value where the standard
    repair would use the floor. Records with no clean version stay quarantined. Returns the loaded
    records, with the copied fields named in `borrowed`. Retrying with the same `run_id` does not
    duplicate silver rows.
    """
    bronze = zones.bronze.read()
    rule = QualityRule.on_records(floor)
    version = struct(
        "ingesttime", rule.budget.alias("Budget"), rule.runtime.alias("RunTime")
    )
    join_keys = record_fields("Id")
    latest_clean = (
        bronze.filter(rule.clean).groupBy(*join_keys).agg(F.max(version).alias("donor"))
    )
    quarantined = distinct_records(
        filter_by_status(bronze, QUARANTINED), *join_keys, *silver_fields()
    )

    invalid = {
        "RunTime": ~holds(col("RunTime") > 0),
        "Budget": ~holds(col("Budget") >= floor),
    }
    repaired_values = {
        name: when(is_invalid, col("donor")[name]).otherwise(col(name))
        for name, is_invalid in invalid.items()
    }
    repaired = stage(
        lookup(quarantined, latest_clean, "Id")
        .filter(col("donor").isNotNull())
        .withColumns(
            repaired_values | {"borrowed": label_matching_fields(*invalid.values())}
        )
        .select("movies", *SILVER_COLUMNS, "borrowed")
    ).rows
    zones.silver.write(repaired, ["movies", "borrowed"], label=run_id)
    set_status(zones.bronze, repaired, LOADED)
    return repaired


def release_undecided(
    zones: Zones, floor: float = BUDGET_FLOOR, run_id: str | None = None
) -> DataFrame:
    """Impute missing values in undecided new records with per-language medians, and load them.

    A language without clean records falls back to the medians of all clean records. If there are
    no clean records at all, nothing is imputed or loaded. Returns the records, with the imputed
    fields named in `filled`. Retrying with the same `run_id` does not duplicate silver rows.
    """
    bronze = zones.bronze.read()
    is_undecided = QualityRule.on_records(floor).undecided
    undecided_df = flatten(
        filter_by_status(bronze, NEW).filter(col("movies").isNotNull() & is_undecided)
    )
    medians, incomplete_df, updated_bronze = run_concurrently(
        zones.spark,
        lambda: _compute_clean_medians(bronze, floor),
        lambda: stage(undecided_df.drop("movies")).rows,
        lambda: advance_status(bronze, NEW, when(is_undecided, LOADED)),
    )
    global_medians = medians.rows.filter(col("OriginalLanguage").isNull()).first()

    def impute(name: str) -> Column:
        return coalesce(
            name,
            f"typical_{name}",
            lit(global_medians and global_medians[f"typical_{name}"]),
        )

    imputed_columns = {
        "filled": label_matching_fields(
            col("RunTime").isNull(), col("Budget").isNull()
        ),
        "RunTime": impute("RunTime").cast("int"),
        "Budget": impute("Budget"),
    }
    imputed_df = lookup(incomplete_df, medians, "OriginalLanguage").withColumns(
        imputed_columns
    )
    imputed_df = imputed_df.select(*SILVER_COLUMNS, "filled")
    if global_medians:
        zones.silver.write(imputed_df, ["filled"], label=run_id)
        zones.bronze.overwrite(updated_bronze, label=run_id)
    return imputed_df


def _compute_clean_medians(bronze: DataFrame, floor: float) -> MaterializedFrame:
    """Compute lower medians of clean records by language. A null language marks the global row."""
    language = col("OriginalLanguage")
    group_key = explode(array_distinct(array(language, lit(None))))
    unpivoted = (
        split_by_rule(flatten(bronze), floor)
        .clean.select(group_key.alias("OriginalLanguage"), *_IMPUTED_FIELDS)
        .unpivot("OriginalLanguage", list(_IMPUTED_FIELDS), "field", "value")
    )
    median_columns = [
        F.max(when(col("field") == name, col("lower"))).alias(f"typical_{name}")
        for name in _IMPUTED_FIELDS
    ]
    medians = median_bounds(unpivoted, ["OriginalLanguage", "field"], "value")
    return stage(medians.groupBy(language).agg(*median_columns))
