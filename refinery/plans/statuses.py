"""Bronze status transitions. A transition always applies to all rows with the same record.

new ── clean ──────────────────────────> loaded
new ── failing ──> quarantined ── repair ──> loaded
new ── undecided ──> new
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from refinery.functions.identity import KEY, with_record_key, record_key
from refinery.functions.quality import QualityRule
from refinery.operators.bloom import bloom_lookup
from refinery.operators.lookup import lookup
from refinery.operators.merge import merge_by_record, propagate_flags
from refinery.schema import BUDGET_FLOOR, LOADED, NEW, QUARANTINED
from refinery.sources.scratch import scratch_scope
from refinery.sources.table import Table


@scratch_scope()
def set_status(bronze: Table, records: DataFrame, status: str) -> DataFrame:
    """Set `status` on every bronze row that matches one of the given records."""
    source = records.select("movies", lit(status).alias("status"))
    return bronze.overwrite(merge_by_record(bronze.read(), source, ["status"]))


def is_pending_transition(from_status: str, to_status: Column) -> Column:
    """Check whether a row is in `from_status` and both its record and `to_status` are non-null."""
    return (
        (col("status") == from_status)
        & col("movies").isNotNull()
        & to_status.isNotNull()
    )


def get_pending_rows(bronze: DataFrame, floor: float = BUDGET_FLOOR) -> DataFrame:
    """Return the bronze rows that the next load or repair will process."""
    return bronze.filter(
        is_pending_transition(NEW, status_after_load(floor))
        | is_pending_transition(QUARANTINED, lit(LOADED))
    )


def advance_status(
    bronze: DataFrame, from_status: str, to_status: Column, unique: bool = False
) -> DataFrame:
    """Set `to_status` on all rows of each record that has at least one row in `from_status`.

    `to_status` is computed from the record; null leaves the status unchanged. Rows already in
    either status are resolved without a join. Set `unique` if bronze is known to have one row per
    record, which skips the join entirely.
    """
    status = col("status")
    is_pending = is_pending_transition(from_status, to_status)
    if unique:
        flagged = bronze.withColumn("due", is_pending)
    else:
        needs_join = (status != from_status) & (status != to_status)
        flagged = propagate_flags(bronze, {"due": is_pending}, only=needs_join)
    updated_status = when(col("due"), to_status).otherwise(status)
    return flagged.withColumn("status", updated_status).drop("due")


def status_after_load(floor: float = BUDGET_FLOOR) -> Column:
    """Return the status of a new record after the load, or null if it is undecided."""
    rule = QualityRule.on_records(floor)
    return when(rule.clean, LOADED).when(rule.failing, QUARANTINED)


def final_status(floor: float = BUDGET_FLOOR) -> Column:
    """Return the status of a new record after both the load and the repair."""
    return when(QualityRule.on_records(floor).undecided, NEW).otherwise(LOADED)


def trace_statuses(bronze: DataFrame, floor: float = BUDGET_FLOOR) -> DataFrame:
    """Add status_after_load and status_after_repair: a run's three merges, done as one."""
    status = col("status")
    outcome = status_after_load(floor)
    flags = {"has_new": status == NEW, "has_quarantined": status == QUARANTINED}
    # A loaded row with a clean record stays loaded regardless of its duplicates' statuses.
    is_final = (status == LOADED) & outcome.eqNullSafe(LOADED)
    load_status = when(col("has_new"), outcome)
    after_load = coalesce(load_status, status)
    needs_repair = coalesce(load_status == QUARANTINED, col("has_quarantined"))
    trace_columns = {
        "status_after_load": after_load,
        "status_after_repair": when(needs_repair, LOADED).otherwise(after_load),
    }
    return (
        propagate_flags(bronze, flags, only=~is_final)
        .withColumns(trace_columns)
        .drop(*flags)
    )


def write_final_statuses(bronze: Table, floor: float = BUDGET_FLOOR) -> DataFrame:
    """Write a run's final statuses in a single overwrite, and return the status trace."""
    renames = {"status": "status_before", "status_after_repair": "status"}
    updated = trace_statuses(bronze.read(), floor).withColumnsRenamed(renames)
    written = bronze.overwrite(updated, notes=["status_before", "status_after_load"])
    return written.withColumnsRenamed(
        {new: old for old, new in reversed(renames.items())}
    )


def get_latest_marks(marks: DataFrame) -> DataFrame:
    """Return the latest status update (`mark`) for each record key. Supports streaming input."""
    return (
        marks.filter(col("movies").isNotNull())
        .groupBy(record_key(marks))
        .agg(F.max(struct("marked_at", "mark_id", "status")).alias("mark"))
    )


def with_marks(bronze: DataFrame, latest_marks: DataFrame) -> DataFrame:
    """Return bronze with the latest marks applied, adding `old_status` and `mark_id`."""
    joined = bloom_lookup(with_record_key(bronze), latest_marks, KEY)
    changes = {
        "old_status": col("status"),
        "status": coalesce("mark.status", "status"),
        "mark_id": col("mark.mark_id"),
    }
    return joined.withColumns(changes).drop(KEY, "mark")


def apply_marks(bronze: Table, latest_marks: DataFrame) -> DataFrame:
    """Overwrite bronze with the latest marks applied, and return the result of `with_marks`."""
    return bronze.overwrite(
        with_marks(bronze.read(), latest_marks), notes=["old_status", "mark_id"]
    )


def audit_marks(marks: DataFrame, bronze: DataFrame) -> DataFrame:
    """Report how many bronze rows each mark matches and whether it conflicts with other marks.

    Both sides are aggregated by record key before the join to avoid a many-to-many fan-out.
    """
    has_record = col("movies").isNotNull()
    bronze_counts = bronze.groupBy(record_key(bronze)).agg(
        count("*").alias("bronze_rows")
    )
    mark_stats = (
        marks.filter(has_record)
        .groupBy(record_key(marks))
        .agg(
            (count("*") - 1).alias("rival_marks"),
            (F.min("status") != F.max("status")).alias("conflict"),
        )
    )
    outcome = (
        when(~has_record, "null_record")
        .when(col("bronze_rows") == 0, "unmatched")
        .when(col("conflict"), "conflict")
        .when(col("rival_marks") > 0, "repeat")
        .otherwise("ok")
    )
    return (
        lookup(with_record_key(marks), mark_stats.join(bronze_counts, KEY, "left"), KEY)
        .fillna(0, ["bronze_rows", "rival_marks"])
        .select("mark_id", "bronze_rows", "rival_marks", outcome.alias("outcome"))
    )
