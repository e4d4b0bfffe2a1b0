"""Jobs that access the zone tables through the SQL catalog."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from refinery.session import run_concurrently
from refinery.sources.datasets import read_dataset, create_sandbox_zones
from refinery.sources.zones import TABLE_NAMES


def register_zone_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, unregister and re-register the four zone tables, then count their rows with SQL.

    The tables are external, so the counts confirm that dropping a catalog entry deletes no data.
    """
    zones = create_sandbox_zones(spark, data_dir)

    def register_and_count(zone: str) -> DataFrame:
        table = zones.table(zone)
        table.overwrite(read_dataset(spark, data_dir, f"stored_{zone}"))
        table.unregister()
        table.register()
        column_count = len(spark.table(table.name).columns)
        return spark.sql(
            "SELECT :shown AS table_name, count(*) AS row_count, :columns AS column_count "
            "FROM IDENTIFIER(:name)",
            {"shown": TABLE_NAMES[zone], "name": table.name, "columns": column_count},
        )

    counts = run_concurrently(
        spark, *[partial(register_and_count, zone) for zone in TABLE_NAMES]
    )
    return reduce(DataFrame.union, counts)


REGISTER_ZONE_TABLES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS row_count,
           (SELECT count(*) FROM (DESCRIBE stored_{zone}))::INTEGER AS column_count
    FROM stored_{zone}""" for zone, name in TABLE_NAMES.items())


def silver_distinct_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the registered silver table with SQL for row counts per language.

    Values are not normalised, so padded or uppercase codes remain visible.
    """
    table_name = create_sandbox_zones(spark, data_dir, "silver").silver.name
    return spark.sql(
        f"SELECT OriginalLanguage, count(*) AS row_count FROM {table_name} GROUP BY OriginalLanguage"
    )


SILVER_DISTINCT_LANGUAGES_SQL = """
    SELECT originallanguage AS OriginalLanguage, count(*) AS row_count
    FROM stored_silver GROUP BY ALL"""


def overwrite_silver_with_new_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate silver to a new schema, keeping the same table name.

    Widens integer columns to bigint, drops `Price` and adds `profit`. Readers see the old table
    until the overwrite completes.
    """
    silver = create_sandbox_zones(spark, data_dir, "silver").silver
    migrated = spark.table(silver.name).select(
        col("movie_id").cast("bigint"),
        col("OriginalLanguage").alias("language_code"),
        col("RunTime").cast("bigint"),
        "Budget",
        "Revenue",
        (col("Revenue") - col("Budget")).alias("profit"),
    )
    silver.overwrite(migrated, replace_schema=True)
    return spark.table(silver.name)


OVERWRITE_SILVER_WITH_NEW_SCHEMA_SQL = """
    SELECT movie_id::BIGINT AS movie_id, originallanguage AS language_code,
           runtime::BIGINT AS RunTime, budget AS Budget, revenue AS Revenue,
           revenue - budget AS profit
    FROM stored_silver"""
