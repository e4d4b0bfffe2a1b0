"""Zone table maintenance: ingest rollback, file format migration and storage cleanup."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    inline,
    last_day,
    lit,
    struct,
    trunc,
    when,
)
from pyspark.sql.types import StructType

from refinery.functions.fields import to_int32
from refinery.functions.identity import record_key
from refinery.plans.retraction import retract_runs
from refinery.plans.upkeep import maintain, migrate_zones
from refinery.queries import common_sql as sql
from refinery.schema import SILVER_COLUMNS
from refinery.sources.datasets import dataset_schema, read_dataset, create_sandbox_zones
from refinery.sources.names import get_registered_format
from refinery.sources.zones import TABLE_NAMES

FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (2, 3, 4))


def retract_ingest_runs(
    spark: SparkSession,
    data_dir: str,
    start_date: date = MARCH,
    end_date: date = date(2024, 3, 31),
) -> DataFrame:
    """Roll back the ingest runs in a date range from all four zones and return the deleted rows.

    Silver and lookup rows are deleted only if no remaining bronze row accounts for them.
    """
    deleted = retract_runs(
        create_sandbox_zones(spark, data_dir, *TABLE_NAMES), start_date, end_date
    )
    deleted_by_zone = {
        "silver": deleted.silver,
        "bronze": deleted.bronze.select(
            to_int32("movies.Id").alias("movie_id"), "status"
        ),
        "genres": deleted.genres.toDF("genre_id", "genre_name"),
        "languages": deleted.languages.select("OriginalLanguage"),
    }
    labeled_dfs = [
        df.withColumn("zone", lit(zone)) for zone, df in deleted_by_zone.items()
    ]
    combined_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), labeled_dfs
    )
    return combined_df.select(
        "zone", *SILVER_COLUMNS, "status", "genre_id", "genre_name"
    )


RETRACT_INGEST_RUNS_SQL = f"""
    WITH bronze AS (
        SELECT *, ingestdate BETWEEN '2024-03-01' AND '2024-03-31' AS gone FROM stored_bronze),
    loaded AS (SELECT DISTINCT movies, gone FROM bronze WHERE status = 'loaded'),
    backing AS (
        SELECT gone, {sql.silver_columns()} FROM loaded WHERE {sql.CLEAN}
        UNION ALL SELECT gone, {sql.repaired_columns()} FROM loaded WHERE {sql.FAILING}),
    affected AS (SELECT * EXCLUDE (gone) FROM backing WHERE gone),
    surplus AS (
        FROM ({sql.SILVER_ROWS}) AS silver
        WHERE EXISTS (FROM affected WHERE affected IS NOT DISTINCT FROM silver)
        EXCEPT ALL SELECT * EXCLUDE (gone) FROM backing WHERE NOT gone),
    genres AS (SELECT unnest(movies.genres) AS genre, gone FROM bronze)
    SELECT 'silver' AS zone, * FROM surplus
    UNION ALL BY NAME
    SELECT 'bronze' AS zone, TRY_CAST(movies.Id AS INTEGER) AS movie_id, status
    FROM bronze WHERE gone
    UNION ALL BY NAME
    SELECT 'genres' AS zone, id AS genre_id, name AS genre_name FROM stored_genres AS known
    WHERE (SELECT bool_and(gone) FROM genres WHERE genre.id = known.id AND genre.name = known.name)
    UNION ALL BY NAME
    SELECT 'languages' AS zone, originallanguage FROM stored_languages AS known
    WHERE (SELECT bool_and(gone) FROM bronze
           WHERE movies.OriginalLanguage = known.originallanguage)"""


def migrate_zone_format(
    spark: SparkSession, data_dir: str, target_format: str = "orc"
) -> DataFrame:
    """Migrate the four zone tables to another file format and profile the resulting catalog tables.

    The row, null and distinct counts of each column must be unchanged by the migration.
    """
    zones = create_sandbox_zones(spark, data_dir, *TABLE_NAMES)
    migrate_zones(zones, target_format)

    def profile_zone(zone: str) -> DataFrame:
        table_name = zones.table(zone).name
        return _profile_columns(spark.table(table_name)).select(
            lit(TABLE_NAMES[zone]).alias("table_name"),
            "column_name",
            lit(get_registered_format(spark, table_name)).alias("table_format"),
            "row_count",
            "null_count",
            "distinct_count",
        )

    return reduce(DataFrame.union, map(profile_zone, TABLE_NAMES))


def _profile_columns(df: DataFrame) -> DataFrame:
    def build_column_stats(name: str) -> Column:
        return struct(
            lit(name.lower()).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            count_distinct(name).alias("distinct_count"),
        )

    struct_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StructType)
    ]
    keyed_df = df.withColumns(
        {name: _nullable_record_key(df, name) for name in struct_columns}
    )
    return keyed_df.agg(
        array(*map(build_column_stats, df.columns)).alias("all")
    ).select(inline("all"))


MIGRATE_ZONE_FORMAT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, '{column}' AS column_name, 'orc' AS table_format,
           count(*) AS row_count, count(*) - count({column}) AS null_count,
           count(DISTINCT {column}) AS distinct_count
    FROM stored_{zone}"""
    for zone, name in TABLE_NAMES.items()
    for column, _ in map(
        str.split, dataset_schema(f"stored_{zone}").lower().split(", ")
    )
)


def maintain_table_storage(
    spark: SparkSession, data_dir: str, versions_to_keep: int = 2
) -> DataFrame:
    """Compact and vacuum bronze after three refreshes and monthly appends; count the retained rows.

    Each old version stores a full copy, and every append adds files that each scan must open.
    """
    source_df = read_dataset(spark, data_dir, "stored_bronze")
    ingest_date = col("ingestdate")
    bronze = create_sandbox_zones(spark, data_dir).bronze
    ingest_month = trunc(ingest_date, "month")
    for cutoff in (FEBRUARY, MARCH, APRIL):
        bronze.overwrite(source_df.filter(ingest_date < cutoff))
    for start in sorted(
        source_df.filter(ingest_date >= APRIL).agg(collect_set(ingest_month)).first()[0]
    ):
        bronze.write(
            source_df.filter(ingest_date.between(start, last_day(lit(start)))),
            label=str(start),
        )
    maintain(bronze, versions_to_keep)

    version_dfs = [
        bronze.read(v).withColumn("version", lit(v.number)) for v in bronze.versions()
    ]
    distinct_count = count_distinct(_nullable_record_key(source_df, "movies"))
    return (
        reduce(DataFrame.union, version_dfs)
        .groupBy("version", "ingestdate", "status")
        .agg(count("*").alias("row_count"), distinct_count.alias("records"))
    )


MAINTAIN_TABLE_STORAGE_SQL = """
    SELECT version, ingestdate, status, count(*) AS row_count, count(DISTINCT movies) AS records
    FROM (SELECT *, unnest(if(ingestdate < '2024-03-01', [2, 3], [3])) AS version
          FROM stored_bronze)
    GROUP BY ALL"""


def _nullable_record_key(df: DataFrame, record_column: str) -> Column:
    return when(col(record_column).isNotNull(), record_key(df, record_column))
