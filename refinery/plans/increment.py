"""Nightly incremental load for zones that retain history. Only new records are added."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from refinery.functions.fields import holds, silver_fields
from refinery.functions.identity import record_key
from refinery.functions.quality import QualityRule
from refinery.operators.records import clean_or_repaired, repair_where
from refinery.plans.bronze import unseen_records
from refinery.plans.load import new_run_id
from refinery.plans.lookups import extend_genres, extend_languages
from refinery.plans.statuses import final_status, write_final_statuses, get_pending_rows
from refinery.schema import BUDGET_FLOOR, NEW, QUARANTINED, SILVER_COLUMNS
from refinery.session import run_concurrently
from refinery.sources.scratch import scratch_scope
from refinery.sources.zones import Zones

INCREMENT = "increment"
_OPEN = "-open"
_BACKLOG = "-backlog"
_ADDED = "-added"
_DONE = "-done"


@scratch_scope()
def load_increment(
    deliveries: DataFrame, zones: Zones, floor: float = BUDGET_FLOOR
) -> None:
    """Load records not yet in bronze into all four zones, and process the bronze backlog.

    A new record has no duplicates in bronze whose status would need updating, so it is appended
    with its final status. Existing files are rewritten at most once, and only for a backlog.

    New records are first staged in the `increment` table. To recover from an interruption, rerun
    the job: it completes the staged increment before starting the next.
    """
    staging = zones.table(INCREMENT)
    if label := staging.last_label(f"*{_OPEN}"):
        previous_run_id = label.removesuffix(_OPEN)
        if staging.written(previous_run_id + _DONE) is None:
            _write_increment(staging.read(), zones, previous_run_id, floor)

    run_id = new_run_id()
    new_records = staging.overwrite(
        unseen_records(deliveries, zones.bronze), label=run_id + _OPEN
    )
    _write_increment(new_records, zones, run_id, floor)


def _write_increment(
    new_records: DataFrame, zones: Zones, run_id: str, floor: float
) -> None:
    """Write an increment idempotently: each write is labelled or inserts only missing rows."""
    zones.bronze.create(new_records.schema)
    backlog = get_pending_rows(zones.bronze.read(), floor)
    records_to_load = new_records.select("movies").union(backlog.select("movies"))
    run_concurrently(
        zones.spark,
        lambda: extend_genres(records_to_load, zones.genres),
        lambda: extend_languages(records_to_load, zones.languages),
    )

    if not backlog.isEmpty():
        zones.silver.write(
            _backlog_rows(zones.bronze.read(), floor), label=run_id + _BACKLOG
        )
        write_final_statuses(zones.bronze, floor)

    silver_rows = clean_or_repaired(new_records.select(*silver_fields()), floor)
    zones.silver.write(silver_rows, exclude=["repaired"], label=run_id + _ADDED)
    zones.bronze.write(
        new_records.withColumn("status", final_status(floor)), label=run_id + _ADDED
    )
    zones.table(INCREMENT).overwrite(new_records.limit(0), label=run_id + _DONE)


def _backlog_rows(bronze: DataFrame, floor: float) -> DataFrame:
    """Build silver rows from the bronze backlog, combining the load and repair steps in one pass.

    Null records are excluded: they can never be marked as loaded, so every run would reload them.
    """
    status = col("status")
    rule = QualityRule.on_rows(floor)
    records = (
        bronze.filter(status.isin(NEW, QUARANTINED) & col("movies").isNotNull())
        .groupBy(record_key(bronze), *silver_fields())
        .agg(
            F.max(status == NEW).alias("is_new"),
            F.max(status == QUARANTINED).alias("is_held"),
        )
        .filter(col("is_held") | ~rule.undecided)
    )
    is_new_and_clean = col("is_new") & holds(rule.clean)
    return repair_where(records, ~is_new_and_clean, floor).select(*SILVER_COLUMNS)
