"""Data quality audits for the zone tables and the source feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from refinery.plans import feed_checks, zone_checks
from refinery.queries import common_sql as sql
from refinery.schema import MEASURES, RECORD_SCHEMA
from refinery.sources.datasets import read_dataset

CANDIDATE_FLOORS = (1, 100_000, 500_000, 1_000_000, 5_000_000)


def repair_impact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid budgets the standard repair would overwrite and invalid runtimes it would keep.

    Run this first, as the repair cannot be undone in silver. Returns one row per violated rule.
    """
    return zone_checks.compute_repair_impact(
        read_dataset(spark, data_dir, "stored_bronze")
    )


REPAIR_IMPACT_AUDIT_SQL = f"""
    SELECT CASE WHEN RunTime <= 0 AND Budget < 1000000 THEN 'both' WHEN RunTime <= 0 THEN 'runtime'
                WHEN Budget < 1000000 THEN 'budget' ELSE 'none' END AS cause,
           count(*) AS records,
           count(*) FILTER (Budget > 1000000) AS budgets_lowered,
           coalesce(sum(Budget - 1000000) FILTER (Budget > 1000000), 0) AS budget_lost,
           count(*) FILTER (Budget IS NULL OR Budget < 1000000) AS budgets_raised,
           count(*) FILTER (RunTime < 0) AS runtimes_flipped,
           count(*) FILTER (RunTime IS NULL OR RunTime = 0) AS runtimes_left_invalid
    FROM (SELECT {sql.silver_columns()} FROM {sql.records_with_status("quarantined")})
    GROUP BY cause"""


def bronze_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze status counts, stuck rows and the cumulative backlog per ingest date.

    A growing `open_to_date` means loads are falling behind. Stuck rows are new but undecided.
    """
    return zone_checks.compute_daily_backlog(
        read_dataset(spark, data_dir, "stored_bronze")
    )


BRONZE_BACKLOG_BY_DAY_SQL = f"""
    SELECT *, sum(new_rows + quarantined_rows) OVER (ORDER BY ingestdate)::BIGINT AS open_to_date
    FROM (
        SELECT ingestdate, count(*) FILTER (status = 'new') AS new_rows,
               count(*) FILTER (status = 'quarantined') AS quarantined_rows,
               count(*) FILTER (status = 'loaded') AS loaded_rows,
               count(*) FILTER (status NOT IN ('new', 'quarantined', 'loaded')) AS other_rows,
               count(*) FILTER (status = 'new' AND {sql.UNDECIDED}) AS stuck_rows
        FROM stored_bronze GROUP BY ingestdate)"""


def audit_bronze_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report manually set statuses that contradict the quality rule or are unrecognised.

    Affected rows are silently skipped or incorrectly repaired. Returns one row per status and
    verdict.
    """
    return zone_checks.find_invalid_statuses(
        read_dataset(spark, data_dir, "stored_bronze")
    )


AUDIT_BRONZE_STATUSES_SQL = f"""
    SELECT CASE WHEN status NOT IN ('new', 'quarantined', 'loaded') THEN 'unknown_status'
                WHEN status = 'quarantined' AND {sql.FAILING} IS NOT TRUE THEN 'wrongly_quarantined'
                WHEN status = 'loaded' AND {sql.UNDECIDED} THEN 'loaded_undecided' END AS finding,
           status, {sql.VERDICT} AS verdict, count(*) AS row_count,
           count(DISTINCT [movies]) AS records, min(ingestdate) AS first_ingestdate
    FROM stored_bronze WHERE finding IS NOT NULL GROUP BY ALL"""


def budget_floor_what_if(
    spark: SparkSession, data_dir: str, floors: Sequence[int] = CANDIDATE_FLOORS
) -> DataFrame:
    """Count bronze records by verdict under alternative budget floors.

    `changed` counts records whose verdict would differ from the one under the current floor.
    """
    return zone_checks.compare_budget_floors(
        read_dataset(spark, data_dir, "stored_bronze"), floors
    )


BUDGET_FLOOR_WHAT_IF_SQL = " UNION ALL ".join(
    f"""
    SELECT {floor}::BIGINT AS budget_floor, count(*) FILTER (verdict = 1) AS clean,
           count(*) FILTER (verdict = 2) AS quarantined, count(*) FILTER (verdict = 3) AS undecided,
           count(*) FILTER (verdict <> today) AS changed
    FROM (
        SELECT CASE WHEN {sql.RUNTIME} > 0 AND movies.Budget >= {floor} THEN 1
                    WHEN {sql.RUNTIME} <= 0 OR movies.Budget < {floor} THEN 2 ELSE 3 END AS verdict,
               CASE WHEN {sql.CLEAN} THEN 1 WHEN {sql.FAILING} THEN 2 ELSE 3 END AS today
        FROM (SELECT DISTINCT movies FROM stored_bronze WHERE movies IS NOT NULL))"""
    for floor in CANDIDATE_FLOORS
)


def reconcile_bronze_with_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies with missing, duplicate, stale or orphaned rows in silver.

    Silver is compared with the rows expected from the loaded bronze records. An empty result
    means the tables are consistent.
    """
    bronze = read_dataset(spark, data_dir, "stored_bronze")
    return zone_checks.reconcile(bronze, read_dataset(spark, data_dir, "stored_silver"))


RECONCILE_BRONZE_WITH_SILVER_SQL = f"""
    WITH loaded AS {sql.records_with_status("loaded")},
    expected AS (
        SELECT {sql.silver_columns()} FROM loaded WHERE {sql.CLEAN}
        UNION ALL SELECT {sql.repaired_columns()} FROM loaded WHERE {sql.FAILING}),
    actual AS ({sql.SILVER_ROWS}),
    tagged AS (
        SELECT movie_id, 'expected' AS tag FROM expected
        UNION ALL SELECT movie_id, 'actual' FROM actual
        UNION ALL SELECT movie_id, 'missing' FROM (FROM expected EXCEPT ALL FROM actual)
        UNION ALL SELECT movie_id, 'surplus' FROM (FROM actual EXCEPT ALL FROM expected))
    SELECT movie_id, count(*) FILTER (tag = 'expected') AS expected_rows,
           count(*) FILTER (tag = 'actual') AS actual_rows,
           count(*) FILTER (tag = 'missing') AS missing_rows,
           count(*) FILTER (tag = 'surplus') AS surplus_rows,
           CASE WHEN actual_rows = 0 THEN 'missing' WHEN expected_rows = 0 THEN 'orphan'
                ELSE 'differs' END AS finding
    FROM tagged GROUP BY movie_id HAVING missing_rows + surplus_rows > 0"""


def validate_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate silver's ids, uniqueness, quality and language coverage before publishing.

    Returns one row for each of the six checks, with its violation count.
    """
    silver = read_dataset(spark, data_dir, "stored_silver")
    return zone_checks.run_silver_checks(
        silver, read_dataset(spark, data_dir, "stored_languages")
    )


VALIDATE_SILVER_SQL = """
    WITH silver AS (FROM stored_silver)
    SELECT *, (SELECT count(*) FROM silver) AS total_rows, violations = 0 AS passed
    FROM (
        SELECT 'id_null' AS check_name, count(*) - count(movie_id) AS violations FROM silver
        UNION ALL SELECT 'id_repeated', count(movie_id) - count(DISTINCT movie_id) FROM silver
        UNION ALL SELECT 'row_repeated', count(*) - count(DISTINCT silver) FROM silver
        UNION ALL SELECT 'runtime_invalid', count(*) FROM silver WHERE coalesce(runtime, 0) <= 0
        UNION ALL SELECT 'budget_invalid', count(*) FROM silver WHERE coalesce(budget, 0) < 1000000
        UNION ALL SELECT 'language_unknown', count(originallanguage)
                  FROM silver ANTI JOIN stored_languages USING (originallanguage))"""


def profile_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field of the delivered records: null, empty and distinct counts, min and max.

    Use this as the basis for new quality rules. Strings and arrays are measured by length.
    """
    return feed_checks.profile_fields(read_dataset(spark, data_dir, "movie_raw"))


PROFILE_RECORD_FIELDS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{field.name}' AS field, count(*) - count(value) AS null_count,
           count(*) FILTER ({"false" if numeric else "length(value) = 0"}) AS empty_count,
           count(DISTINCT value) AS distinct_count,
           min(measure)::DOUBLE AS min_value, max(measure)::DOUBLE AS max_value
    FROM (SELECT movies.{field.name} AS value, {"value" if numeric else "length(value)"} AS measure
          FROM movie_raw)"""
    for field in RECORD_SCHEMA
    for numeric in [field.dataType.typeName() in ("long", "double")]
)


def uploader_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failing, incomplete, duplicate and late deliveries per uploader.

    A delivery is `resent` if any uploader sent the same record earlier, and `late` if it arrived
    more than a day after export.
    """
    return feed_checks.uploader_scorecard(read_dataset(spark, data_dir, "movie_raw"))


UPLOADER_QUALITY_SCORECARD_SQL = f"""
    SELECT uploader, count(*) AS deliveries, count(*) FILTER {sql.CLEAN} AS clean,
           count(*) FILTER {sql.FAILING} AS failing, count(*) FILTER {sql.UNDECIDED} AS undecided,
           failing / deliveries AS failing_share,
           count(*) FILTER (movies IS NOT NULL AND nth > 1) AS resent,
           count(*) FILTER (epoch_us(arrived_at) - epoch_us(exported_at) > 86400000000) AS late
    FROM (
        SELECT *, row_number() OVER (PARTITION BY movies ORDER BY arrived_at, delivery_id) AS nth
        FROM {sql.DELIVERIES})
    GROUP BY uploader"""


def daily_quarantine_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when the delivery failure rate spikes relative to the previous seven days.

    An alert fires above 1.5 times the baseline rate and usually indicates a broken export.
    """
    return feed_checks.failure_alerts(read_dataset(spark, data_dir, "movie_raw"))


DAILY_QUARANTINE_ALERTS_SQL = f"""
    WITH days AS (
        SELECT {sql.utc_date("arrived_at")} AS arrival_day, count(*) AS deliveries,
               count(*) FILTER {sql.FAILING} AS failing
        FROM {sql.DELIVERIES} GROUP BY 1)
    SELECT today.*, today.failing / today.deliveries AS failing_share,
           sum(past.failing) / sum(past.deliveries) AS baseline_share,
           (2 * today.failing * sum(past.deliveries) > 3 * sum(past.failing) * today.deliveries)
               IS TRUE AS alert
    FROM days AS today
    LEFT JOIN days AS past ON today.arrival_day - past.arrival_day BETWEEN 1 AND 7
    GROUP BY 1, 2, 3"""


def monthly_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months whose runtime or monetary distributions drift from the bronze baseline.

    `distance` ranges from 0 (identical distributions) to 1 (no overlap).
    """
    deliveries = read_dataset(spark, data_dir, "movie_raw")
    return feed_checks.value_drift(
        deliveries, read_dataset(spark, data_dir, "stored_bronze")
    )


def _histogram_sql(source: str, month: str, timestamp_col: str) -> str:
    tiebreakers = ", ".join(f"movies.{field} DESC NULLS LAST" for field in MEASURES)
    table = f"""(
        FROM {source} WHERE movies.Id IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY {month}, movies.Id ORDER BY {timestamp_col} DESC, {tiebreakers}))"""
    unpivoted = " UNION ALL ".join(
        f"SELECT {month} AS month, '{field}' AS field, movies.{field}::DOUBLE AS value FROM {table}"
        for field in MEASURES
    )
    return f"""(
        SELECT month, field, count(*) AS size,
               CASE WHEN value > 0 THEN floor(ln(value) / ln(2))::VARCHAR WHEN value = 0 THEN 'zero'
                    WHEN value < 0 THEN 'negative' ELSE 'null' END AS band,
               size / sum(size) OVER (PARTITION BY month, field) AS share
        FROM ({unpivoted}) GROUP BY month, field, band)"""


_ARRIVAL_MONTH = f"date_trunc('month', {sql.utc_date('arrived_at')})::DATE"

MONTHLY_VALUE_DRIFT_SQL = f"""
    SELECT arrived.month, field, sum(arrived.size)::BIGINT AS row_count,
           sum(greatest(arrived.share - coalesce(usual.share, 0), 0)) AS distance,
           round(distance, 9) > 0.1 AS drifted
    FROM {_histogram_sql("movie_raw", _ARRIVAL_MONTH, "arrived_at")} AS arrived
    LEFT JOIN {_histogram_sql("stored_bronze", "NULL", "ingesttime")} AS usual USING (field, band)
    GROUP BY 1, 2"""


def sample_failing_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small, deterministic sample of failing deliveries, stratified by uploader.

    The same sample size limit applies to every uploader, regardless of volume. Use `weight` to
    extrapolate a finding to all of an uploader's failing deliveries.
    """
    return feed_checks.sample_failing_deliveries(
        read_dataset(spark, data_dir, "movie_raw")
    )


SAMPLE_FAILING_FOR_REVIEW_SQL = f"""
    SELECT delivery_id, uploader, movies.Id, movies.RunTime, movies.Budget,
           count(*) OVER sender / least(count(*) OVER sender, 5) AS weight
    FROM {sql.DELIVERIES} WHERE {sql.FAILING}
    WINDOW sender AS (PARTITION BY uploader)
    QUALIFY row_number() OVER (PARTITION BY uploader ORDER BY sha256(delivery_id::VARCHAR)) <= 5"""
